SELECT pull_date, ticker, expiry, strike, option_type, count(*) AS row_count,
       min(option_symbol) AS first_symbol, max(option_symbol) AS last_symbol
FROM contract_facts
GROUP BY ALL
HAVING row_count > 1
