WITH gex AS (
    SELECT ticker,
           list(struct_pack(strike, expiry, net_gex, total_oi, gex_rank) ORDER BY gex_rank) AS items
    FROM top_gex_strikes GROUP BY ticker
),
flow AS (
    SELECT ticker,
           list(struct_pack(strike, expiry, option_type, volume, oi_delta_1d, flow_pressure_label)
                ORDER BY flow_rank) AS items
    FROM top_flow_alerts GROUP BY ticker
),
coming AS (
    SELECT list(struct_pack(event_date, event_type, event_name, impact) ORDER BY event_no) AS items
    FROM upcoming_events
)
SELECT ticker, position_id, pull_date, spot, max_pain_strike, max_pain_convergence_pct, net_gex,
       pc_ratio, gex_regime, net_gex_avg_5d, net_gex_delta_1d, gex_alert, warrant_strike,
       warrant_dte, moneyness, distance_to_strike_pct, theta_regime, intrinsic_total,
       share_position_value, total_position_value,
       if(warrant_mark > 0, warrant_market_value, NULL) AS warrant_market_value,
       if(warrant_mark > 0, daily_unrealized_pnl, NULL) AS daily_unrealized_pnl,
       if(warrant_mark > 0, warrant_iv, NULL) AS warrant_iv,
       if(warrant_mark > 0, position_delta, NULL) AS position_delta,
       if(warrant_mark > 0, position_theta, NULL) AS position_theta,
       if(warrant_mark > 0, position_vega, NULL) AS position_vega,
       iv_atm, iv_percentile_252d, iv_regime, iv_history_days, flow_signal,
       coalesce(gex.items, []) AS top_gex,
       coalesce(flow.items, []) AS top_flow,
       coalesce((SELECT items FROM coming), []) AS coming_events,
       CASE left(gex_regime, 8) WHEN 'POSITIVE' THEN 'stabilizing'
            WHEN 'NEGATIVE' THEN 'amplifying' ELSE 'neutral' END AS dealer_stance,
       if(max_pain_convergence_pct < 3, 'converging', 'diverging') AS max_pain_verdict
FROM dashboard LEFT JOIN gex USING (ticker) LEFT JOIN flow USING (ticker)
QUALIFY pull_date = max(pull_date) OVER (PARTITION BY ticker)
