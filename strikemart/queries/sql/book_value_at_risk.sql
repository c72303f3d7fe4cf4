WITH moves AS (
    SELECT ticker, pull_date AS scenario, spot / earlier AS move
    FROM (SELECT *, lag(spot) OVER (PARTITION BY ticker ORDER BY pull_date) AS earlier
          FROM daily_spot)
    WHERE spot > 0 AND earlier > 0
),
outcomes AS (
    SELECT p.pull_date, scope, if(scope = 'ticker', p.ticker, NULL) AS ticker, position_id, scenario,
           total_position_value - p.share_position_value * move
               - greatest(spot * move - warrant_strike, 0) * warrant_qty AS loss
    FROM position_monitor p
    JOIN moves m ON m.ticker = p.ticker AND scenario BETWEEN p.pull_date - 365 AND p.pull_date,
         (VALUES ('ticker'), ('book')) scopes(scope)
    WHERE total_position_value IS NOT NULL
),
holders AS (
    SELECT pull_date, scope, ticker, count(DISTINCT position_id) AS positions,
           count(DISTINCT scenario) AS scenarios
    FROM outcomes GROUP BY ALL
),
ranked AS (
    SELECT pull_date, ticker, sum(loss) AS summed,
           row_number() OVER (PARTITION BY pull_date, ticker ORDER BY sum(loss) DESC) AS place
    FROM outcomes GROUP BY pull_date, ticker, scenario
)
SELECT h.*, min(summed) AS value_at_risk, avg(summed) AS expected_shortfall
FROM holders h JOIN ranked r
  ON r.pull_date = h.pull_date AND r.ticker IS NOT DISTINCT FROM h.ticker
WHERE place <= (scenarios + 19) // 20
GROUP BY ALL
