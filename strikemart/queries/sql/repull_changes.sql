WITH pulls AS (
    SELECT DISTINCT pull_date, ticker, option_symbol, pull_ts_utc,
                    open_interest, volume, underlying_close
    FROM option_quotes
)
SELECT n.pull_date, n.ticker, n.option_symbol,
       n.pull_ts_utc, o.pull_ts_utc AS old_pull_ts_utc,
       n.open_interest, o.open_interest AS old_open_interest,
       n.volume, o.volume AS old_volume,
       n.underlying_close, o.underlying_close AS old_underlying_close
FROM pulls n ASOF JOIN pulls o
  ON n.pull_date = o.pull_date AND n.ticker = o.ticker AND n.option_symbol = o.option_symbol
 AND n.pull_ts_utc > o.pull_ts_utc
WHERE n.open_interest IS DISTINCT FROM o.open_interest
   OR n.volume IS DISTINCT FROM o.volume
   OR n.underlying_close IS DISTINCT FROM o.underlying_close
