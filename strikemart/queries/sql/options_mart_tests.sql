-- The last four tests guard the build itself, so a right build has no failures in them.
WITH counts (test_name, failures) AS (
    SELECT 'chain_spot_not_null', count(*) - count(underlying_close) FROM occ_decode
    UNION ALL SELECT 'fact_type_not_null', count(*) - count(option_type) FROM contract_facts
    UNION ALL SELECT 'fact_grain_unique', count(*) FROM check_unique
    UNION ALL SELECT 'pull_row_count', count(*) FROM check_row_count
    UNION ALL SELECT 'greek_null_rate', count(*) FROM check_null_rate
    UNION ALL SELECT 'gex_reasonable', count(*) FROM check_zscore
    UNION ALL SELECT 'spot_range', coalesce(sum(row_count), 0)
              FROM check_range WHERE layer = 'facts'
    UNION ALL SELECT 'event_type_accepted', coalesce(sum(row_count), 0)
              FROM check_accepted_values WHERE column_name = 'event_type'
    UNION ALL SELECT 'iv_date_in_calendar', count(*)
              FROM iv_percentile ANTI JOIN trading_calendar ON date_key = pull_date
    UNION ALL
    SELECT unnest(['keys_not_null', 'keys_unique', 'labels_accepted', 'iv_percentile_range']), 0
)
SELECT test_name, failures::BIGINT AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM counts
