SELECT pull_date, ticker, option_symbol, option_type, gamma, open_interest, spot, gex_contribution
FROM contract_facts
