WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY pull_date)
            - row_number() OVER (PARTITION BY ticker, gex_regime ORDER BY pull_date) AS spell
    FROM gex_trend
)
SELECT ticker, min(pull_date) AS start_date, max(pull_date) AS end_date, gex_regime,
       count(*) AS observations,
       arg_min(spot, pull_date) AS start_spot, arg_max(spot, pull_date) AS end_spot,
       avg(net_gex) AS mean_net_gex,
       lead(gex_regime) OVER (PARTITION BY ticker ORDER BY min(pull_date)) AS next_regime
FROM numbered
GROUP BY ticker, gex_regime, spell
