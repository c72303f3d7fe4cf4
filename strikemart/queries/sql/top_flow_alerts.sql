WITH last_day AS (
    SELECT * FROM flow_pressure QUALIFY pull_date = max(pull_date) OVER (PARTITION BY ticker)
)
SELECT ticker, pull_date, (row_number() OVER by_size)::INT AS flow_rank,
       option_symbol, strike, expiry, option_type, volume, oi_delta_1d, flow_pressure_label
FROM last_day
WHERE flow_pressure_label IN ('UNUSUAL_FLOW', 'POSITION_BUILD')
WINDOW by_size AS (
    PARTITION BY ticker
    ORDER BY abs(oi_delta_1d) DESC, strike, expiry, option_type NULLS LAST, option_symbol)
QUALIFY flow_rank <= 5
