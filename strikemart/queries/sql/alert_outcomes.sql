WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY pull_date) AS n FROM daily_spot
)
SELECT alert_type, (later.n - d.n)::INT AS horizon, count(*) AS pairs,
       count(*) FILTER (later.spot < d.spot) AS falls,
       median(later.spot / d.spot) AS median_ratio,
       median(abs(later.spot / d.spot - 1)) AS median_abs_move
FROM gex_flip_alert
JOIN numbered d USING (pull_date, ticker)
JOIN numbered later ON later.ticker = d.ticker AND later.n - d.n IN (1, 5, 20)
WHERE d.spot > 0 AND later.spot > 0
GROUP BY ALL
