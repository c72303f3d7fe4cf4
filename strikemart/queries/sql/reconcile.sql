WITH figures AS (
    SELECT ticker, pull_date AS metric_date,
           unnest(['max_pain', 'pc_ratio', 'net_gex']) AS metric,
           unnest([max_pain_strike, pc_ratio, net_gex]) AS mart_value
    FROM daily_snapshot
    UNION ALL SELECT ticker, trade_date, 'daily_close', close FROM bar_load
),
published AS (
    SELECT DISTINCT ON (ticker, metric_date, metric, source_name) *
    FROM outside_metrics WHERE outside_value IS NOT NULL
    ORDER BY received_at DESC, observation_id DESC
)
SELECT rule_id, ticker, metric_date, metric, source_name, mart_value, outside_value,
       CASE WHEN mart_value IS NULL OR outside_value IS NULL OR tolerance IS NULL THEN 'unavailable'
            WHEN abs(mart_value - outside_value)
                 <= if(kind = 'relative', tolerance * abs(outside_value), tolerance) + 1e-9
            THEN 'pass'
            ELSE if(severity = 'error', 'error', 'warn') END AS status
FROM reconciliation_rules
JOIN figures USING (metric)
LEFT JOIN published USING (ticker, metric_date, metric, source_name)
