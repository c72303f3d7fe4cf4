WITH years AS (
    SELECT d.pull_date, d.ticker, d.expiry_bucket, d.spot, d.iv_atm, d.atm_strike,
           count(*) AS history_days,
           100 * count(*) FILTER (w.iv_atm < d.iv_atm) / nullif(count(*) - 1, 0) AS share_below,
           avg(w.iv_atm) AS mean, min(w.iv_atm) AS lowest, max(w.iv_atm) AS highest
    FROM atm_iv d JOIN atm_iv w USING (ticker, expiry_bucket)
    WHERE d.pull_date - w.pull_date BETWEEN 0 AND 365
    GROUP BY ALL
)
SELECT pull_date, ticker, expiry_bucket, spot, iv_atm, atm_strike, history_days,
       if(history_days >= 252, round(share_below + 1e-9, 2), NULL) AS iv_percentile_252d,
       round(mean + 1e-9, 6) AS iv_avg_trailing,
       lowest AS iv_min_trailing, highest AS iv_max_trailing,
       CASE WHEN history_days < 252 THEN 'INSUFFICIENT_DATA' WHEN share_below < 25 THEN 'IV_LOW'
            WHEN share_below > 75 THEN 'IV_HIGH' ELSE 'IV_NORMAL' END AS iv_regime
FROM years
