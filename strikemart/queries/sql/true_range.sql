SELECT b.ticker, b.trade_date, b.high, b.low, b.close,
       list_max([b.high - b.low, abs(b.high - p.close), abs(b.low - p.close)]) AS tr
FROM bar_load b ASOF LEFT JOIN bar_load p ON p.ticker = b.ticker AND b.trade_date > p.trade_date
