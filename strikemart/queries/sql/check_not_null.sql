SELECT 'chain' AS layer, ticker, pull_date AS row_date, option_symbol,
       'underlying_close' AS null_columns
FROM occ_decode WHERE underlying_close IS NULL
UNION ALL
SELECT 'facts', ticker, pull_date, option_symbol, 'option_type'
FROM contract_facts WHERE option_type IS NULL
UNION ALL
SELECT 'bars', ticker, trade_date, '',
       concat_ws(',', if(open IS NULL, 'open', NULL), if(high IS NULL, 'high', NULL),
                      if(low IS NULL, 'low', NULL), if(close IS NULL, 'close', NULL))
FROM bar_load WHERE open + high + low + close IS NULL
