SELECT d.ticker, d.pull_date, d.net_gex AS total_net_gex,
       avg(w.net_gex) AS mean_5d, stddev_samp(w.net_gex) AS stddev_5d, count(*) AS trailing_days,
       abs(d.net_gex - mean_5d) / nullif(stddev_5d, 0) AS z_score
FROM (SELECT DISTINCT ON (ticker) * FROM daily_net_gex ORDER BY pull_date DESC) d
JOIN daily_net_gex w ON w.ticker = d.ticker AND d.pull_date - w.pull_date BETWEEN 1 AND 5
GROUP BY d.ticker, d.pull_date, d.net_gex
HAVING trailing_days >= 3 AND z_score > 3
