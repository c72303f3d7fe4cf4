SELECT b.ticker, b.trade_date, b.atr14,
       round(100 * count(*) FILTER (w.atr14 < b.atr14) / greatest(count(*) - 1, 1) + 1e-9, 2)
           AS atr_percentile_60d
FROM bar_facts b JOIN bar_facts w USING (ticker)
WHERE b.atr14 IS NOT NULL AND w.atr14 IS NOT NULL
GROUP BY ALL
