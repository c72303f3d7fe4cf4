WITH newest AS (
    SELECT DISTINCT ON (pull_date, ticker, option_symbol) *,
           CASE WHEN length(option_symbol) = length(ticker) + 15
                THEN right(option_symbol, 15) END AS suffix
    FROM chain_flatten
    ORDER BY pull_ts_utc DESC, doc_id DESC, entry_no DESC
)
SELECT * EXCLUDE (suffix, doc_id, entry_no),
       CASE WHEN regexp_full_match(suffix[1:6], '[0-9]{6}')
            THEN try_strptime('20' || suffix[1:6], '%Y%m%d')::DATE END AS expiry,
       CASE suffix[7] WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END AS option_type,
       CASE WHEN regexp_full_match(suffix[8:15], '[0-9]{8}')
            THEN TRY_CAST(suffix[8:15] AS DOUBLE) / 1000 END AS strike,
       doc_id
FROM newest
