WITH strikes AS (
    SELECT pull_date, ticker, strike, sum(open_interest) AS held FROM contract_facts GROUP BY ALL
),
ordered AS (
    SELECT pull_date, ticker, list(strike ORDER BY held DESC, strike) AS busiest
    FROM strikes GROUP BY ALL
)
SELECT pull_date, ticker, busiest[1] AS top_oi_strike_1, busiest[2] AS top_oi_strike_2,
       busiest[3] AS top_oi_strike_3
FROM ordered
