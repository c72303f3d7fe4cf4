WITH near_iv AS (SELECT * FROM iv_percentile WHERE expiry_bucket = 'NEAR')
SELECT pull_date, ticker, position_id, s.spot, s.max_pain_strike, max_pain_convergence_pct,
       s.net_gex, top_gex_strike, gex_trend.gex_regime, net_gex_avg_5d, gex_trend.net_gex_delta_1d,
       spot_delta_1d, alert_type AS gex_alert, s.pc_ratio, COLUMNS('^top_oi_strike_'),
       own.warrant_strike, warrant_qty, own.dte AS warrant_dte, own.intrinsic_total, own.moneyness,
       own.theta_regime, distance_to_strike_pct, share_position_value, total_position_value,
       warrant_mark, warrant_market_value, daily_unrealized_pnl, implied_vol AS warrant_iv,
       position_delta, position_theta, position_vega,
       near_iv.iv_atm, near_iv.iv_percentile_252d, near_iv.iv_regime,
       history_days AS iv_history_days,
       unusual_flow_count, position_build_count, top_build_strike, flow_signal,
       volume_call_put_ratio, peak_spot, trough_spot, recovery_from_trough, drawdown_from_peak,
       range_position_pct, time_remaining_pct
FROM daily_snapshot s
LEFT JOIN gex_trend USING (pull_date, ticker)
LEFT JOIN gex_flip_alert USING (pull_date, ticker)
LEFT JOIN near_iv USING (pull_date, ticker)
LEFT JOIN flow_summary USING (pull_date, ticker)
LEFT JOIN position_monitor own USING (pull_date, ticker)
LEFT JOIN position_mtm USING (pull_date, ticker, position_id)
LEFT JOIN position_lifecycle USING (pull_date, ticker, position_id)
