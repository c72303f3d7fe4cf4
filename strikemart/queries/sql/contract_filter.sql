SELECT pull_date, ticker, option_symbol, expiry, strike, spot, open_interest, dte
FROM contract_facts
