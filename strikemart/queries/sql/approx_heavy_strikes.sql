SELECT date_trunc('month', pull_date)::DATE AS month_start, ticker, strike,
       sum(volume)::BIGINT AS estimated_volume,
       (sum(sum(volume)) OVER (PARTITION BY month_start))::BIGINT AS month_volume
FROM contract_facts
WHERE volume > 0
GROUP BY month_start, ticker, strike
QUALIFY estimated_volume * 200 >= month_volume
