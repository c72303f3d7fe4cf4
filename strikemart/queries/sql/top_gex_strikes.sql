SELECT ticker, pull_date, gex_rank, strike, expiry, net_gex, total_oi
FROM strike_gex
QUALIFY gex_rank <= 5 AND pull_date = max(pull_date) OVER (PARTITION BY ticker)
