SELECT pull_date, ticker, spot, max_pain_strike,
       round(abs(spot - max_pain_strike) / nullif(spot, 0) * 100 + sign(spot) * 1e-9, 2)
           AS max_pain_convergence_pct,
       net_gex, top_gex_strike, pc_ratio, top_oi_strike_1, top_oi_strike_2, top_oi_strike_3
FROM daily_spot
NATURAL JOIN max_pain_nearest
NATURAL JOIN daily_net_gex
NATURAL JOIN put_call_ratio
NATURAL JOIN top_oi_strikes
