WITH marked AS (
    SELECT DISTINCT ON (position_id, pull_date) *,
           coalesce(mid_price, theo, last_trade_price) AS mark, mark * warrant_qty AS worth
    FROM warrant_positions JOIN contract_facts USING (ticker)
    WHERE option_type = 'call' AND expiry = warrant_expiry AND strike = warrant_strike
    ORDER BY option_symbol
)
SELECT m.position_id, m.pull_date, m.ticker, m.spot, m.warrant_strike, m.warrant_expiry, m.dte,
       m.mark AS warrant_mark, m.worth AS warrant_market_value, p.worth AS prior_market_value,
       m.worth - coalesce(p.worth, 0) AS daily_unrealized_pnl,
       m.implied_vol, m.delta, m.theta, m.vega,
       m.delta * m.warrant_qty AS position_delta,
       m.theta * m.warrant_qty AS position_theta,
       m.vega * m.warrant_qty AS position_vega
FROM marked m
ASOF LEFT JOIN marked p ON p.position_id = m.position_id AND m.pull_date > p.pull_date
