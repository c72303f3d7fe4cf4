WITH sums AS (
    SELECT pull_date, ticker, strike, expiry, dte, series_type,
           coalesce(sum(gex_contribution) FILTER (option_type = 'call'), 0) AS call_gex,
           coalesce(sum(gex_contribution) FILTER (option_type = 'put'), 0) AS put_gex,
           sum(gex_contribution) AS net_gex,
           sum(open_interest)::BIGINT AS total_oi,
           avg(implied_vol) AS avg_iv
    FROM contract_facts GROUP BY ALL
)
SELECT *, (row_number() OVER by_size)::INT AS gex_rank
FROM sums
WINDOW by_size AS (PARTITION BY pull_date, ticker
                   ORDER BY if(abs(net_gex) < 1e-6, 0, abs(net_gex)) DESC, strike, expiry)
