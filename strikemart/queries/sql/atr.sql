WITH ranges AS (
    SELECT ticker, trade_date,
           list(tr) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 13 PRECEDING) AS recent
    FROM true_range
)
SELECT ticker, trade_date, if(len(recent) = 14, list_avg(recent), NULL) AS atr14 FROM ranges
