SELECT run_date, source_name, target_table, count(*) AS runs,
       count(*) FILTER (run_status = 'SUCCESS') AS succeeded,
       count(*) FILTER (run_status = 'FAILED') AS failed,
       count(*) FILTER (run_status = 'RUNNING') AS running,
       count(*) FILTER (run_status = 'SKIPPED') AS skipped,
       runs - succeeded - failed - running - skipped AS other_status,
       coalesce(sum(rows_ingested) FILTER (run_status = 'SUCCESS'), 0)::BIGINT AS rows_ingested,
       median(run_duration_sec::DOUBLE) AS median_duration_sec,
       max(run_duration_sec) AS max_duration_sec,
       count(*) FILTER (run_duration_sec >= 600) AS timed_out
FROM ingestion_jobs
GROUP BY run_date, source_name, target_table
