SELECT ticker, option_symbol, expiry, option_type, strike,
       min(pull_date) AS first_seen_date,
       max(pull_date) AS last_seen_date,
       count(*) AS days_seen,
       min(pull_date) FILTER (volume > 0) AS first_traded_date,
       coalesce(sum(volume), 0)::BIGINT AS total_volume,
       max(open_interest) AS peak_oi,
       first(pull_date ORDER BY open_interest DESC, pull_date)
           FILTER (open_interest IS NOT NULL) AS peak_oi_date,
       last(open_interest ORDER BY pull_date) AS last_oi
FROM occ_decode
GROUP BY ALL
