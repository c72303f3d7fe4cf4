SELECT observation_id, o.ticker, metric_date, source_name, outside_value, close,
       CASE WHEN close IS NULL OR outside_value IS NULL THEN 'unavailable'
            WHEN abs(close - outside_value) <= 1e-3 * abs(outside_value) + 1e-9 THEN 'pass'
            ELSE 'warn' END AS status
FROM outside_metrics o JOIN bar_load b ON b.ticker = o.ticker AND trade_date = metric_date
WHERE metric = 'daily_close'
