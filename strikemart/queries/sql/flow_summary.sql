WITH marked AS (
    SELECT *, flow_pressure_label = 'UNUSUAL_FLOW' AS unusual,
           flow_pressure_label = 'POSITION_BUILD' AS building
    FROM flow_pressure
)
SELECT pull_date, ticker, count(*) AS total_contracts, sum(volume)::BIGINT AS total_volume,
       sum(if(option_type = 'call', volume, 0))::BIGINT AS call_volume,
       sum(if(option_type = 'put', volume, 0))::BIGINT AS put_volume,
       round(call_volume / nullif(put_volume, 0) + sign(call_volume) * sign(put_volume) * 1e-9, 2)
           AS volume_call_put_ratio,
       count(*) FILTER (unusual) AS unusual_flow_count,
       sum(if(unusual, volume, 0))::BIGINT AS unusual_flow_volume,
       sum(if(unusual, delta_weighted_volume, 0)) AS unusual_delta_volume,
       count(*) FILTER (building) AS position_build_count,
       sum(if(building, oi_delta_1d, 0))::BIGINT AS position_build_oi_delta,
       first(strike ORDER BY oi_delta_1d DESC, strike) FILTER (building) AS top_build_strike,
       if(unusual_flow_count >= 5, 'HIGH_ACTIVITY',
          if(unusual_flow_count >= 2, 'MODERATE_ACTIVITY', 'NORMAL')) AS flow_signal
FROM marked
GROUP BY pull_date, ticker
