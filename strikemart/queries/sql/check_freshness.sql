WITH loads AS (
    SELECT 'options' AS mart, ticker, max(pull_ts_utc) AS last_pull_ts_utc
    FROM option_quotes GROUP BY ticker
    UNION ALL
    SELECT 'bars', ticker, max(pull_ts_utc) FROM bar_load GROUP BY ticker
)
SELECT *,
       (epoch_us(TIMESTAMP '2026-04-24 12:00:00') - epoch_us(last_pull_ts_utc)) / 3600e6
           AS age_hours,
       if(age_hours > 48, 'error', if(age_hours > 26, 'warn', 'pass')) AS status
FROM loads
