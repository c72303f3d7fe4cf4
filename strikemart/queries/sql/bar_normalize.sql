SELECT ticker, make_timestamp(epoch_us(bar_ts))::DATE AS trade_date, provider, source_symbol,
       bar_open AS open, bar_high AS high, bar_low AS low, bar_close AS close,
       bar_volume AS volume, pull_ts_utc, bar_ts
FROM vendor_bars
WHERE make_timestamp(epoch_us(pull_ts_utc))::DATE - trade_date
      BETWEEN 1 AND coalesce(lookback_days, 5)
