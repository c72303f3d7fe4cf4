SELECT pull_date, ticker, last(spot ORDER BY pull_ts_utc, spot) AS spot,
       count(DISTINCT spot) AS spot_count, min(spot) AS min_spot, max(spot) AS max_spot
FROM contract_facts
GROUP BY pull_date, ticker
