WITH controls (mart, control_class, tests) AS (VALUES
    ('options', 'pk_integrity', ['keys_not_null', 'fact_type_not_null']),
    ('options', 'fk_integrity', ['iv_date_in_calendar']),
    ('options', 'accepted_ranges', ['spot_range', 'event_type_accepted']),
    ('options', 'duplicate_detection', ['keys_unique', 'fact_grain_unique']),
    ('options', 'null_rate_threshold', ['greek_null_rate', 'chain_spot_not_null']),
    ('options', 'completeness_volume', ['pull_row_count']),
    ('bars', 'pk_integrity', ['keys_not_null']),
    ('bars', 'fk_integrity', ['bar_date_in_calendar']),
    ('bars', 'accepted_ranges', ['close_range']),
    ('bars', 'duplicate_detection', ['keys_unique']),
    ('bars', 'null_rate_threshold', ['fact_prices_not_null'])
),
results AS (
    SELECT 'options' AS mart, * FROM options_mart_tests
    UNION ALL SELECT 'bars', * FROM bar_mart_tests
),
findings (mart, control_class, n, grade) AS (
    SELECT mart, control_class, failures, 'error'
    FROM controls JOIN results USING (mart) WHERE list_contains(tests, test_name)
    UNION ALL SELECT mart, 'freshness', 1, status FROM check_freshness
    UNION ALL SELECT if(metric = 'daily_close', 'bars', 'options'), 'business_reconciliation', 1,
                     status
              FROM reconcile
    UNION ALL SELECT 'bars', 'completeness_volume', 1, 'error'
              FROM bar_load GROUP BY ticker HAVING count(*) < 250
    UNION ALL SELECT mart, unnest(['freshness', 'business_reconciliation', 'completeness_volume']),
                     0, 'error'
              FROM controls
)
SELECT mart, control_class, sum(n)::BIGINT AS violations,
       if(violations = 0, 'pass', if(sum(n) FILTER (grade = 'error') = 0, 'warn', 'fail')) AS status
FROM findings
WHERE grade IN ('warn', 'error')
GROUP BY mart, control_class
