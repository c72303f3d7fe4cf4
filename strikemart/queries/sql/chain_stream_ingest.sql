SELECT DISTINCT ON (pull_date, ticker, option_symbol) *
FROM (SELECT * FROM landed_chain UNION ALL SELECT *, NULL FROM occ_decode)
ORDER BY pull_ts_utc DESC, doc_id DESC NULLS LAST
