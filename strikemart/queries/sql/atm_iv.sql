SELECT DISTINCT ON (pull_date, ticker, expiry_bucket)
       pull_date, ticker, if(dte <= 45, 'NEAR', if(dte <= 90, 'MID', 'FAR')) AS expiry_bucket,
       option_symbol, dte, spot, implied_vol AS iv_atm, strike AS atm_strike
FROM contract_facts
WHERE option_type = 'call' AND series_type = 'MONTHLY' AND implied_vol > 0
ORDER BY abs(strike - spot), dte, strike, option_symbol
