WITH log_returns AS (
    SELECT ticker, trade_date,
           ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date)) AS r
    FROM bar_load WHERE close > 0
),
realized AS (
    SELECT ticker, trade_date,
           if(count(r) OVER recent = 20, stddev_samp(r) OVER recent * sqrt(252), NULL) AS vol
    FROM log_returns
    WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
)
SELECT DISTINCT ON (v.pull_date, v.ticker)
       v.pull_date, v.ticker, iv_atm, b.trade_date AS bar_date, vol AS realized_vol,
       iv_atm - vol AS vol_premium, regime
FROM atm_iv v
LEFT JOIN realized b ON b.ticker = v.ticker AND v.pull_date - b.trade_date BETWEEN 1 AND 5
LEFT JOIN bar_regime_trailing g ON g.ticker = b.ticker AND g.trade_date = b.trade_date
WHERE expiry_bucket = 'NEAR'
ORDER BY b.trade_date DESC
