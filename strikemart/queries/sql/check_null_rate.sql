SELECT pull_date, ticker, count(*) AS total, total - count(gamma) AS null_gamma,
       total - count(delta) AS null_delta, total - count(implied_vol) AS null_iv
FROM contract_facts
GROUP BY pull_date, ticker
HAVING greatest(null_gamma, null_delta, null_iv) * 20 > total
