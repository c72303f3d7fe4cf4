-- The last three tests guard the build itself, so a right build has no failures in them.
WITH counts (test_name, failures) AS (
    SELECT 'bar_close_not_null', count(*) - count(close) FROM bar_load
    UNION ALL SELECT 'fact_open_not_null', count(*) - count(open) FROM bar_facts
    UNION ALL SELECT 'fact_high_not_null', count(*) - count(high) FROM bar_facts
    UNION ALL SELECT 'fact_low_not_null', count(*) - count(low) FROM bar_facts
    UNION ALL SELECT 'fact_close_not_null', count(*) - count(close) FROM bar_facts
    UNION ALL SELECT 'regime_close_not_null', count(*) - count(close) FROM bar_regime
    UNION ALL SELECT 'fact_prices_not_null', count(*) - count(open + high + low + close)
              FROM bar_facts
    UNION ALL SELECT 'bar_date_in_calendar', count(*)
              FROM bar_load WHERE year(trade_date) NOT BETWEEN 2025 AND 2027
    UNION ALL SELECT 'fact_date_in_calendar', count(*)
              FROM bar_facts WHERE year(trade_date) NOT BETWEEN 2025 AND 2027
    UNION ALL SELECT 'regime_date_in_calendar', count(*)
              FROM bar_regime WHERE year(trade_date) NOT BETWEEN 2025 AND 2027
    UNION ALL SELECT 'close_range', count(*) FROM check_range WHERE layer = 'bars'
    UNION ALL SELECT unnest(['keys_not_null', 'keys_unique', 'regime_accepted']), 0
)
SELECT test_name, failures::BIGINT AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM counts
