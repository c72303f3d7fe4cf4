WITH gaps AS (
    SELECT pull_date, ticker, count(*) AS quotes_without_spot
    FROM occ_decode WHERE coalesce(underlying_close, 0) <= 0 GROUP BY ALL
),
closes AS (
    SELECT trade_date AS pull_date, ticker, close AS fallback_spot FROM bar_load WHERE close > 0
),
old_counts AS (SELECT pull_date, ticker, count(*) AS n FROM contract_facts GROUP BY ALL),
new_counts AS (SELECT pull_date, ticker, count(*) AS n FROM mended_facts GROUP BY ALL)
SELECT pull_date, ticker, quotes_without_spot, fallback_spot,
       if(fallback_spot IS NULL, 'unavailable', 'mended') AS status,
       coalesce(old_counts.n, 0) AS old_facts, coalesce(new_counts.n, 0) AS new_facts,
       spot, net_gex, max_pain_strike, pc_ratio
FROM gaps
LEFT JOIN closes USING (pull_date, ticker)
LEFT JOIN old_counts USING (pull_date, ticker)
LEFT JOIN new_counts USING (pull_date, ticker)
LEFT JOIN mended_snapshot USING (pull_date, ticker)
