SELECT * FROM (
    SELECT pull_date, ticker, count(*) AS row_count,
           coalesce(i.min_rows, 500) AS min_rows, coalesce(i.max_rows, 3000) AS max_rows
    FROM occ_decode LEFT JOIN instruments i USING (ticker)
    GROUP BY ALL
)
WHERE row_count NOT BETWEEN min_rows AND max_rows
