SELECT f.pull_date, f.ticker, f.option_symbol, f.expiry,
       t.is_trading_day AS trade_is_trading_day, t.is_early_close AS trade_is_early_close,
       t.has_fomc AS trade_has_fomc, t.has_nfp AS trade_has_nfp,
       t.has_cpi AS trade_has_cpi, t.has_earnings AS trade_has_earnings,
       e.is_trading_day AS expiry_is_trading_day, e.is_early_close AS expiry_is_early_close,
       e.has_fomc AS expiry_has_fomc, e.has_nfp AS expiry_has_nfp,
       e.has_cpi AS expiry_has_cpi, e.has_earnings AS expiry_has_earnings,
       CASE WHEN t.date_key IS NOT NULL AND e.date_key IS NOT NULL THEN (
           SELECT count(*) FROM trading_calendar c
           WHERE c.is_trading_day AND c.date_key > f.pull_date AND c.date_key <= f.expiry)
       END::INT AS trading_days_left
FROM contract_facts f
LEFT JOIN trading_calendar t ON t.date_key = f.pull_date
LEFT JOIN trading_calendar e ON e.date_key = f.expiry
