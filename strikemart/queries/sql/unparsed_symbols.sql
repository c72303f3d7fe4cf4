SELECT ticker, (row_number() OVER by_size)::INT AS symbol_rank, pull_date, option_symbol,
       length(option_symbol)::INT AS symbol_length, bid, ask, open_interest, gamma
FROM occ_decode
WHERE expiry IS NULL
WINDOW by_size AS (
    PARTITION BY ticker ORDER BY open_interest DESC NULLS LAST, pull_date, option_symbol)
QUALIFY symbol_rank <= 20
