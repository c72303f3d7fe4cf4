SELECT * EXCLUDE (doc_id)
FROM landed_chain ANTI JOIN option_quotes USING (pull_date, ticker, option_symbol)
