SELECT relation, ticker, missing_date, count(*) AS row_count
FROM (
    SELECT 'fact_pull_date' AS relation, ticker, pull_date AS missing_date FROM contract_facts
    UNION ALL SELECT 'fact_expiry', ticker, expiry FROM contract_facts
    UNION ALL SELECT 'iv_pull_date', ticker, pull_date FROM iv_percentile
    UNION ALL SELECT 'bar_trade_date', ticker, trade_date FROM bar_load
)
WHERE year(missing_date) NOT BETWEEN 2025 AND 2027
GROUP BY ALL
