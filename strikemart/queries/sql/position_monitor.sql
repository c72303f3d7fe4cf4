WITH days AS (
    SELECT *, (warrant_expiry - pull_date)::INT AS dte,
           100 * (spot - warrant_strike) / nullif(warrant_strike, 0) AS above,
           100 * (warrant_strike - spot) / nullif(spot, 0) AS to_go,
           spot::VARCHAR::DECIMAL(30, 15) * 10 >= warrant_strike::VARCHAR::DECIMAL(30, 15) * 9
               AS near
    FROM warrant_positions JOIN daily_spot USING (ticker)
)
SELECT position_id, d.pull_date, d.ticker, d.spot, warrant_strike, warrant_qty, warrant_expiry, dte,
       (greatest(d.spot, warrant_strike) - warrant_strike) * warrant_qty AS intrinsic_total,
       round(above + sign(above) * 1e-9, 2) AS moneyness_pct,
       round(to_go + sign(to_go) * 1e-9, 2) AS distance_to_strike_pct,
       if(d.spot >= warrant_strike, 'ITM', if(near, 'NEAR_MONEY', 'OTM')) AS moneyness,
       if(dte > 120, 'LOW', if(dte > 60, 'MEDIUM', 'HIGH')) AS theta_regime,
       d.spot * share_qty AS share_position_value,
       intrinsic_total + share_position_value AS total_position_value,
       iv_atm, iv_percentile_252d, iv_regime, history_days AS iv_history_days
FROM days d LEFT JOIN iv_percentile v
  ON v.pull_date = d.pull_date AND v.ticker = d.ticker AND v.expiry_bucket = 'NEAR'
