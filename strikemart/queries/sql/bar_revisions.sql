WITH latest AS (
    SELECT DISTINCT ON (ticker, trade_date) *,
           count(*) OVER (PARTITION BY ticker, trade_date) AS deliveries
    FROM (SELECT DISTINCT * FROM bar_normalize)
    ORDER BY pull_ts_utc DESC, bar_ts DESC
)
SELECT ticker, trade_date, deliveries,
       concat_ws(',', if(s.open IS DISTINCT FROM l.open, 'open', NULL),
                      if(s.high IS DISTINCT FROM l.high, 'high', NULL),
                      if(s.low IS DISTINCT FROM l.low, 'low', NULL),
                      if(s.close IS DISTINCT FROM l.close, 'close', NULL),
                      if(s.volume IS DISTINCT FROM l.volume, 'volume', NULL)) AS changed_fields,
       s.close AS stored_close, l.close AS latest_close,
       s.volume AS stored_volume, l.volume AS latest_volume, l.pull_ts_utc AS latest_pull_ts_utc
FROM bar_load s JOIN latest l USING (ticker, trade_date)
WHERE changed_fields <> ''
