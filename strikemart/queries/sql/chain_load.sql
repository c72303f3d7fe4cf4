WITH accepted AS (
    SELECT * EXCLUDE (doc_id) FROM landed_chain l
    WHERE NOT EXISTS (
        SELECT 1 FROM occ_decode q WHERE q.ticker = l.ticker AND q.pull_date > l.pull_date)
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM occ_decode ANTI JOIN accepted USING (pull_date, ticker, option_symbol)
