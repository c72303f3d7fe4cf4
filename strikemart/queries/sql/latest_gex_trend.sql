SELECT DISTINCT ON (ticker)
       ticker, pull_date, gex_regime, net_gex, net_gex_avg_5d, spot, spot_avg_5d,
       max_pain_distance_pct, count(*) OVER (PARTITION BY ticker) AS history_rows
FROM gex_trend
ORDER BY pull_date DESC
