WITH graded AS (
    SELECT d.*,
           CASE WHEN doc_id NOT IN (SELECT doc_id FROM readable_documents) THEN 'FAILED'
                WHEN pull_date < (SELECT max(pull_date) FROM option_quotes WHERE ticker = d.ticker)
                THEN 'SKIPPED' ELSE 'SUCCESS' END AS run_status
    FROM chain_documents d
)
SELECT doc_id, ticker, provider AS source_name, 'chain' AS target_table, pull_date AS run_date,
       run_status,
       (SELECT count(DISTINCT option_symbol) FROM chain_flatten f
        WHERE f.doc_id = g.doc_id AND g.run_status = 'SUCCESS') AS rows_ingested,
       CASE WHEN payload IS NULL THEN 'the document has no payload'
            WHEN run_status = 'FAILED'
            THEN 'the payload is not a JSON object with an array at data.options'
       END AS error_message
FROM graded g
