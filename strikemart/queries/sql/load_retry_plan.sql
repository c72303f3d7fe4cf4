WITH named AS (
    SELECT *, CASE WHEN json_valid(config_json) THEN config_json -> '$.ticker' END AS named,
           CASE WHEN json_type(named) = 'VARCHAR' THEN named ->> '$' END AS ticker
    FROM ingestion_jobs
)
SELECT source_name, target_table, run_date, ticker, count(*) OVER same_load AS attempts,
       job_id AS last_job_id, run_status AS last_status, error_message AS last_error
FROM named
WINDOW same_load AS (PARTITION BY source_name, target_table, run_date, ticker)
QUALIFY count(*) FILTER (run_status IN ('SUCCESS', 'SKIPPED')) OVER same_load = 0
    AND row_number() OVER (same_load ORDER BY started_at DESC NULLS LAST, job_id DESC) = 1
