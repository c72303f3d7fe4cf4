WITH days AS (SELECT DATE '2025-01-01' + n::INT AS date_key FROM range(1095) AS offsets (n))
SELECT date_key,
       (isodow(date_key) - 1)::INT AS dow,
       isodow(date_key) <= 5 AND (holiday_date IS NULL OR early_close IS TRUE) AS is_trading_day,
       holiday_date IS NOT NULL AS is_holiday,
       early_close IS TRUE AS is_early_close,
       holiday_name,
       date_key IN (SELECT event_date FROM macro_events WHERE event_type = 'FOMC') AS has_fomc,
       date_key IN (SELECT event_date FROM macro_events WHERE event_type = 'NFP') AS has_nfp,
       date_key IN (SELECT event_date FROM macro_events WHERE event_type = 'CPI') AS has_cpi,
       date_key IN (SELECT event_date FROM macro_events WHERE event_type = 'EARNINGS')
           AS has_earnings,
       week(date_key)::INT AS week_of_year, month(date_key)::INT AS month,
       quarter(date_key)::INT AS quarter, year(date_key)::INT AS year
FROM days LEFT JOIN market_holidays ON holiday_date = date_key
