WITH quotes AS (SELECT DISTINCT * FROM option_quotes),
latest AS (
    SELECT q.*,
           CASE WHEN length(q.option_symbol) = length(q.ticker) + 15
                THEN right(q.option_symbol, 15) END AS suffix
    FROM quotes q
    WHERE NOT EXISTS (
        SELECT 1 FROM quotes n
        WHERE n.pull_date = q.pull_date AND n.ticker = q.ticker
          AND n.option_symbol = q.option_symbol AND n.pull_ts_utc > q.pull_ts_utc)
)
SELECT * EXCLUDE (suffix),
       CASE WHEN regexp_full_match(suffix[1:6], '[0-9]{6}')
            THEN try_strptime('20' || suffix[1:6], '%Y%m%d')::DATE END AS expiry,
       CASE suffix[7] WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END AS option_type,
       CASE WHEN regexp_full_match(suffix[8:15], '[0-9]{8}')
            THEN TRY_CAST(suffix[8:15] AS DOUBLE) / 1000 END AS strike
FROM latest
