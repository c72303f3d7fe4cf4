WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n
    FROM bar_facts WHERE atr14 IS NOT NULL
),
ranks AS (
    SELECT b.ticker, b.trade_date, b.atr14,
           round(100 * count(*) FILTER (w.atr14 < b.atr14) / greatest(count(*) - 1, 1) + 1e-9, 2)
               AS atr_percentile_60d
    FROM numbered b JOIN numbered w ON w.ticker = b.ticker AND b.n - w.n BETWEEN 0 AND 59
    GROUP BY ALL
)
SELECT ticker, trade_date, close, atr14, adx14, atr_percentile_60d,
       if(adx14 >= 25, if(atr_percentile_60d > 75, 'STRONG_TREND', 'TRENDING'),
                       if(atr_percentile_60d < 25, 'LOW_VOL_RANGE', 'RANGING')) AS regime
FROM adx JOIN ranks USING (ticker, trade_date)
