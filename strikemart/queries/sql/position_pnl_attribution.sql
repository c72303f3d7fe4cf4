SELECT m.position_id, m.pull_date, m.ticker, (m.pull_date - p.pull_date)::INT AS days,
       m.warrant_market_value - m.prior_market_value AS pnl,
       p.position_delta * (m.spot - p.spot) AS delta_pnl,
       p.position_theta * (m.pull_date - p.pull_date) AS theta_pnl,
       p.position_vega * 100 * (m.implied_vol - p.implied_vol) AS vega_pnl,
       pnl - delta_pnl - theta_pnl - vega_pnl AS unexplained_pnl
FROM position_mtm m
ASOF JOIN position_mtm p ON p.position_id = m.position_id AND m.pull_date > p.pull_date
