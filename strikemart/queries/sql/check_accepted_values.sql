SELECT column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'event_type' AS column_name, event_type AS bad_value FROM macro_events
    WHERE event_type NOT IN ('FOMC', 'NFP', 'CPI', 'EARNINGS', 'GEOPOLITICAL', 'BROKER')
    UNION ALL
    SELECT 'run_status', run_status FROM ingestion_jobs
    WHERE run_status NOT IN ('SUCCESS', 'FAILED', 'RUNNING', 'SKIPPED')
    UNION ALL
    SELECT 'option_type', option_type FROM contract_facts WHERE option_type NOT IN ('call', 'put')
    UNION ALL
    SELECT 'series_type', series_type FROM contract_facts
    WHERE series_type NOT IN ('MONTHLY', 'LEAP', 'WARRANT')
)
GROUP BY ALL
