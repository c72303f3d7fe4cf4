SELECT pull_date, ticker, option_symbol, expiry, dte, series_type FROM contract_facts
