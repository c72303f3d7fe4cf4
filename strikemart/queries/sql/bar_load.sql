SELECT DISTINCT ON (ticker, trade_date) * EXCLUDE (bar_ts)
FROM bar_normalize
ORDER BY pull_ts_utc, bar_ts
