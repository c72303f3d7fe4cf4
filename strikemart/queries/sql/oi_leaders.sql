WITH last_day AS (
    SELECT * FROM contract_facts QUALIFY pull_date = max(pull_date) OVER (PARTITION BY ticker)
)
SELECT ticker, pull_date,
       (row_number() OVER (PARTITION BY ticker ORDER BY sum(open_interest) DESC, strike))::INT
           AS oi_rank,
       strike, sum(open_interest)::BIGINT AS total_oi,
       sum(if(option_type = 'call', open_interest, 0))::BIGINT AS call_oi,
       sum(if(option_type = 'put', open_interest, 0))::BIGINT AS put_oi
FROM last_day
GROUP BY ticker, pull_date, strike
QUALIFY oi_rank <= 10
