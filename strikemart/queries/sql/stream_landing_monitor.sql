WITH sizes AS (SELECT doc_id, count(*) AS n FROM chain_flatten GROUP BY doc_id)
SELECT provider,
       to_timestamp(floor(epoch(pull_ts_utc) / 3600) * 3600) AS window_start,
       count(*) AS documents,
       count(DISTINCT ticker) AS tickers,
       count(*) FILTER (doc_id NOT IN (SELECT doc_id FROM readable_documents)) AS unreadable,
       coalesce(sum(n), 0)::BIGINT AS entries,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(pull_ts_utc) > 26 * 3600e6)
           AS late_documents,
       max(landed_at) AS last_landed_at
FROM chain_documents LEFT JOIN sizes USING (doc_id)
GROUP BY provider, window_start
