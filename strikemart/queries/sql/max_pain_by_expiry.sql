WITH listed AS (SELECT *, round(strike * 1000)::HUGEINT AS mills FROM contract_facts),
settlements AS (
    SELECT pull_date, ticker, expiry, strike, mills, count(*) AS weight FROM listed GROUP BY ALL
),
payouts AS (
    SELECT pull_date, ticker, expiry, s.strike, s.weight,
           sum(l.open_interest * greatest(0, CASE l.option_type
               WHEN 'call' THEN s.mills - l.mills WHEN 'put' THEN l.mills - s.mills END)) AS paid
    FROM settlements s JOIN listed l USING (pull_date, ticker, expiry)
    GROUP BY ALL
)
SELECT pull_date, ticker, expiry, count(*) AS strike_count,
       first(strike ORDER BY paid * weight, strike) AS max_pain_strike,
       min(paid * weight)::DOUBLE / 10 AS total_pain,
       first(strike ORDER BY paid, strike) AS plain_strike,
       min(paid)::DOUBLE / 10 AS plain_pain
FROM payouts
GROUP BY pull_date, ticker, expiry
