SELECT l.pull_date, l.ticker, l.option_symbol, l.doc_id,
       CASE WHEN s.ticker IS NULL THEN 'inserted'
            WHEN l.pull_ts_utc >= s.pull_ts_utc THEN 'replaced' ELSE 'kept' END AS outcome,
       s.pull_ts_utc AS old_pull_ts_utc,
       s.open_interest AS old_open_interest,
       if(outcome = 'kept', s.pull_ts_utc, l.pull_ts_utc) AS pull_ts_utc,
       if(outcome = 'kept', s.open_interest, l.open_interest) AS open_interest
FROM landed_chain l LEFT JOIN occ_decode s USING (pull_date, ticker, option_symbol)
WHERE l.pull_date < (SELECT max(pull_date) FROM option_quotes q WHERE q.ticker = l.ticker)
