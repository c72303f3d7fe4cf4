SELECT * FROM occ_decode QUALIFY pull_date = max(pull_date) OVER (PARTITION BY ticker)
