WITH means AS (
    SELECT d.pull_date, d.ticker, count(*) AS trailing_days, avg(w.net_gex) AS net_gex_avg_5d,
           avg(w.spot) AS spot_avg_5d, avg(w.pc_ratio) AS pc_ratio_avg_5d
    FROM daily_snapshot d
    JOIN daily_snapshot w ON w.ticker = d.ticker AND d.pull_date - w.pull_date BETWEEN 0 AND 5
    GROUP BY ALL
)
SELECT d.pull_date, d.ticker, d.spot, d.net_gex, d.max_pain_strike, d.pc_ratio,
       net_gex_avg_5d, spot_avg_5d, pc_ratio_avg_5d,
       d.net_gex - p.net_gex AS net_gex_delta_1d,
       d.spot - p.spot AS spot_delta_1d,
       CASE WHEN d.net_gex > 1e-6
            THEN if(d.net_gex - net_gex_avg_5d > 1e-6, 'POSITIVE_EXPANDING', 'POSITIVE_STABLE')
            WHEN d.net_gex < -1e-6
            THEN if(net_gex_avg_5d - d.net_gex > 1e-6, 'NEGATIVE_EXPANDING', 'NEGATIVE_STABLE')
            ELSE 'NEUTRAL' END AS gex_regime,
       abs(d.spot - d.max_pain_strike) / nullif(d.spot, 0) * 100 AS max_pain_distance_pct,
       trailing_days
FROM daily_snapshot d
JOIN means USING (pull_date, ticker)
ASOF LEFT JOIN daily_snapshot p ON p.ticker = d.ticker AND d.pull_date > p.pull_date
