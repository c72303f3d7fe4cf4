SELECT pull_date, ticker, sum(net_gex) AS net_gex, arg_min(strike, gex_rank) AS top_gex_strike
FROM strike_gex
GROUP BY pull_date, ticker
