WITH days AS (
    SELECT ticker,
           unnest(generate_series(min(pull_date), max(pull_date), INTERVAL 1 DAY))::DATE AS date_key
    FROM option_quotes GROUP BY ticker
)
SELECT ticker, date_key, (isodow(date_key) - 1)::INT AS dow, week(date_key)::INT AS week_of_year,
       month(date_key)::INT AS month, quarter(date_key)::INT AS quarter, year(date_key)::INT AS year
FROM days
