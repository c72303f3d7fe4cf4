SELECT ticker, trade_date, b.open, b.high, b.low, b.close, b.volume,
       round(tr + sign(tr) * 1e-9, 4) AS tr, round(atr14 + sign(atr14) * 1e-9, 4) AS atr14
FROM bar_load b JOIN true_range USING (ticker, trade_date) JOIN atr USING (ticker, trade_date)
