SELECT ticker, length(option_symbol)::INT AS symbol_length,
       count(*) AS row_count, count(*) - count(expiry) AS undecoded_count
FROM occ_decode GROUP BY ALL
UNION ALL
SELECT ticker, NULL, count(*), count(*) - count(expiry) FROM occ_decode GROUP BY ticker
