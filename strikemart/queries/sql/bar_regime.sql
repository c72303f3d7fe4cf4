SELECT ticker, trade_date, close, atr14, adx14, atr_percentile_60d,
       if(adx14 >= 25, if(atr_percentile_60d > 75, 'STRONG_TREND', 'TRENDING'),
                       if(atr_percentile_60d < 25, 'LOW_VOL_RANGE', 'RANGING')) AS regime
FROM adx JOIN atr_percentile USING (ticker, trade_date)
