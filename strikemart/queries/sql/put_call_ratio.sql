SELECT pull_date, ticker,
       coalesce(sum(open_interest) FILTER (option_type = 'put'), 0)::BIGINT AS put_oi,
       coalesce(sum(open_interest) FILTER (option_type = 'call'), 0)::BIGINT AS call_oi,
       put_oi / nullif(call_oi, 0) AS pc_ratio
FROM contract_facts
GROUP BY pull_date, ticker
