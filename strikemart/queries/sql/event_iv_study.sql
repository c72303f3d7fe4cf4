WITH sessions AS (
    SELECT date_key, lag(date_key) OVER (ORDER BY date_key) AS eve,
           lead(date_key) OVER (ORDER BY date_key) AS morrow
    FROM trading_calendar WHERE is_trading_day
),
event_days AS (
    SELECT DISTINCT event_type, date_key, eve, morrow
    FROM sessions JOIN macro_events ON event_date = date_key
    WHERE event_type IN ('FOMC', 'NFP', 'CPI', 'EARNINGS')
)
SELECT b.ticker, event_type, count(*) AS event_days,
       avg(b.iv_atm) AS mean_iv_before, avg(a.iv_atm) AS mean_iv_after,
       count(*) FILTER (a.iv_atm < b.iv_atm) AS iv_falls
FROM event_days
JOIN atm_iv b ON b.pull_date = eve AND b.expiry_bucket = 'NEAR'
JOIN atm_iv a ON a.pull_date = morrow AND a.expiry_bucket = 'NEAR' AND a.ticker = b.ticker
GROUP BY ALL
