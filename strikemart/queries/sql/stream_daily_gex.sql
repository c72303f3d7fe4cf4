WITH sums AS (
    SELECT pull_date, ticker, count(*) AS contracts, sum(gex_contribution) AS net_gex
    FROM contract_facts GROUP BY ALL
)
SELECT pull_date, ticker, contracts, spot, net_gex, call_oi, put_oi, pc_ratio
FROM sums NATURAL JOIN daily_spot NATURAL JOIN put_call_ratio
