SELECT ticker, series_type, count(*) AS row_count,
       (row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, series_type))::INT
           AS series_rank
FROM contract_facts
GROUP BY ticker, series_type
