SELECT pull_date, coalesce(i.asset_class, 'unknown') AS asset_class, count(*) AS tickers,
       count(*) FILTER (s.net_gex > 1e-6) AS long_gamma,
       count(*) FILTER (s.net_gex < -1e-6) AS short_gamma,
       sum(s.net_gex) AS net_gex, median(pc_ratio) AS median_pc_ratio,
       first(ticker ORDER BY s.net_gex, ticker) FILTER (s.net_gex < -1e-6) AS most_short_ticker
FROM daily_snapshot s LEFT JOIN instruments i USING (ticker)
GROUP BY ALL
