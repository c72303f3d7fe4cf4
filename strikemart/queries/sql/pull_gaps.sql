WITH pulled AS (SELECT DISTINCT ticker, pull_date FROM option_quotes),
spans AS (SELECT ticker, min(pull_date) AS since, max(pull_date) AS till FROM pulled GROUP BY ALL),
expected AS (
    SELECT s.ticker, date_key, p.pull_date,
           count(p.pull_date) OVER (PARTITION BY s.ticker ORDER BY date_key) AS pulls_so_far
    FROM spans s
    JOIN trading_calendar ON is_trading_day AND date_key BETWEEN since AND till
    LEFT JOIN pulled p ON p.ticker = s.ticker AND p.pull_date = date_key
)
SELECT ticker, min(date_key) AS gap_start, max(date_key) AS gap_end, count(*) AS missing_days
FROM expected
WHERE pull_date IS NULL
GROUP BY ticker, pulls_so_far
