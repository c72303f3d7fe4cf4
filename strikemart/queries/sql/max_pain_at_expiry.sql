SELECT p.ticker, p.expiry, p.pull_date AS last_pull_date, max_pain_strike,
       b.spot AS spot_before, e.spot AS spot_at_expiry,
       abs(b.spot - max_pain_strike) - abs(e.spot - max_pain_strike) > 1e-9 AS converged
FROM (SELECT DISTINCT ON (ticker, expiry) * FROM max_pain_by_expiry ORDER BY pull_date DESC) p
JOIN daily_spot b ON b.ticker = p.ticker AND b.pull_date = p.pull_date
JOIN daily_spot e ON e.ticker = p.ticker AND e.pull_date = p.expiry
