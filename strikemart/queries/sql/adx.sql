SELECT ticker, trade_date, close, adx14
FROM directional_index JOIN bar_facts USING (ticker, trade_date)
