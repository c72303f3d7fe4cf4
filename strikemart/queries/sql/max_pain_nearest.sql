SELECT DISTINCT ON (pull_date, ticker) pull_date, ticker, expiry, max_pain_strike
FROM max_pain_by_expiry
ORDER BY expiry
