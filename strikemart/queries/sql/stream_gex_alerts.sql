SELECT pull_date, ticker, alert_type, net_gex, prev_net_gex, gex_regime, prev_gex_regime
FROM gex_flip_alert
WHERE alert_type <> 'NO_ALERT'
