WITH retries AS (
    SELECT source_name AS provider, run_date AS pull_date, ticker, attempts
    FROM load_retry_plan WHERE target_table = 'chain' AND ticker IS NOT NULL
),
recovered AS (SELECT * FROM later_entries SEMI JOIN retries USING (provider, pull_date, ticker)),
stored AS (
    SELECT pull_date, ticker, option_symbol FROM recovered
    UNION SELECT pull_date, ticker, option_symbol FROM option_quotes
),
sent AS (SELECT DISTINCT provider, pull_date, ticker, true AS was_sent FROM later_chain_documents),
sound AS (SELECT DISTINCT provider, pull_date, ticker, true AS ok FROM later_readable_documents)
SELECT provider AS source_name, pull_date AS run_date, ticker,
       if(ok, 'SUCCESS', 'FAILED') AS run_status,
       (SELECT count(DISTINCT option_symbol) FROM recovered e
        WHERE (e.provider, e.pull_date, e.ticker) = (r.provider, r.pull_date, r.ticker))
           AS rows_ingested,
       if(ok, NULL, if(was_sent, 'no document is readable', 'no document was sent'))
           AS error_message,
       attempts + 1 AS attempts, ok IS NULL AS still_open,
       (SELECT count(*) FROM stored s WHERE s.pull_date = r.pull_date AND s.ticker = r.ticker)
           AS chain_rows
FROM retries r
LEFT JOIN sent USING (provider, pull_date, ticker)
LEFT JOIN sound USING (provider, pull_date, ticker)
