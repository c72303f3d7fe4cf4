SELECT f.pull_date, f.ticker, f.option_symbol, f.expiry, f.strike, f.option_type, f.spot, f.dte,
       f.series_type, f.volume, f.open_interest,
       f.open_interest::BIGINT - p.open_interest AS oi_delta_1d,
       f.volume * coalesce(abs(f.delta), 0) AS delta_weighted_volume,
       f.volume * coalesce(abs(f.gamma), 0) AS gamma_weighted_volume,
       CASE WHEN f.volume >= greatest(500, f.open_interest / 2) THEN 'UNUSUAL_FLOW'
            WHEN oi_delta_1d >= 100 THEN 'POSITION_BUILD'
            WHEN f.volume > 0 AND oi_delta_1d <= 0 THEN 'TRADING_CHURN'
            ELSE 'NORMAL' END AS flow_pressure_label
FROM contract_facts f ASOF JOIN contract_facts p
  ON p.ticker = f.ticker AND p.option_symbol = f.option_symbol AND f.pull_date > p.pull_date
