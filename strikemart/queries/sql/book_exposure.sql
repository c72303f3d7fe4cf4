SELECT pull_date, if(grouping(ticker) = 1, 'book', 'ticker') AS scope, ticker,
       count(*) AS positions, count(warrant_market_value) AS marked_positions,
       count(*) FILTER (moneyness = 'ITM') AS itm_positions,
       sum(total_position_value) AS total_position_value,
       sum(warrant_market_value) AS warrant_market_value,
       sum(daily_unrealized_pnl) AS daily_unrealized_pnl,
       sum(position_delta * spot) AS dollar_delta,
       sum(position_theta) AS position_theta, sum(position_vega) AS position_vega
FROM dashboard
WHERE position_id IS NOT NULL
GROUP BY pull_date, ROLLUP (ticker)
