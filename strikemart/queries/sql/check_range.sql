SELECT *, count(*) AS row_count
FROM (
    SELECT 'facts' AS layer, ticker, pull_date AS row_date, spot AS price,
           coalesce(i.min_price, 5) AS min_price, coalesce(i.max_price, 500) AS max_price
    FROM contract_facts LEFT JOIN instruments i USING (ticker)
    UNION ALL
    SELECT 'bars', ticker, trade_date, close, coalesce(min_price, 500), coalesce(max_price, 10000)
    FROM bar_load LEFT JOIN instruments USING (ticker)
)
WHERE price NOT BETWEEN min_price AND max_price
GROUP BY ALL
