SELECT d.pull_date, d.ticker, d.spot, d.net_gex, p.net_gex AS prev_net_gex,
       d.gex_regime, p.gex_regime AS prev_gex_regime, d.net_gex_delta_1d, d.max_pain_distance_pct,
       CASE WHEN p.net_gex < -1e-6 AND d.net_gex > 1e-6 THEN 'GEX_FLIP_POSITIVE'
            WHEN p.net_gex > 1e-6 AND d.net_gex < -1e-6 THEN 'GEX_FLIP_NEGATIVE'
            WHEN d.net_gex < -1e-6 AND d.net_gex_delta_1d < -1e-6 THEN 'NEGATIVE_GEX_WORSENING'
            WHEN d.gex_regime <> p.gex_regime THEN 'REGIME_CHANGE'
            ELSE 'NO_ALERT' END AS alert_type
FROM gex_trend d ASOF JOIN gex_trend p ON p.ticker = d.ticker AND d.pull_date > p.pull_date
WHERE d.trailing_days >= 2
