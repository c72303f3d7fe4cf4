SELECT pull_date, ticker, option_symbol, volume, open_interest, oi_delta_1d, flow_pressure_label
FROM flow_pressure
WHERE flow_pressure_label IN ('UNUSUAL_FLOW', 'POSITION_BUILD')
