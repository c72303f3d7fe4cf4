SELECT pull_date, ticker, expiry, strike, option_type, option_symbol, bid, ask,
       if(bid > 0 AND ask > 0, (bid + ask) / 2, last_trade_price) AS mid_price,
       last_trade_price, coalesce(volume, 0) AS volume, open_interest, iv AS implied_vol,
       delta, gamma, theta, vega, rho, theo,
       (expiry - pull_date)::INT AS dte,
       underlying_close AS spot,
       coalesce(gamma, 0) * open_interest * 100 * (spot * spot) * 1e-2
           * if(option_type = 'call', 1, -1) + 0 AS gex_contribution,
       CASE WHEN EXISTS (SELECT 1 FROM warrant_positions p
                         WHERE p.ticker = q.ticker AND p.warrant_expiry = q.expiry) THEN 'WARRANT'
            WHEN expiry - pull_date > 365 THEN 'LEAP' ELSE 'MONTHLY' END AS series_type,
       provider, pull_ts_utc, vendor_timestamp
FROM occ_decode q
WHERE strike IS NOT NULL AND underlying_close IS NOT NULL
  AND open_interest > 0 AND expiry - pull_date > 7
