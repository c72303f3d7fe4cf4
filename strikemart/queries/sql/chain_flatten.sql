WITH entries AS (
    SELECT doc_id, pull_date, ticker, provider, pull_ts_utc,
           TRY_CAST(body ->> '$.data.close' AS DOUBLE) AS underlying_close,
           body ->> '$.timestamp' AS vendor_timestamp,
           unnest(json_extract(body, '$.data.options[*]')) AS entry,
           unnest(range(json_array_length(body, '$.data.options')::INT))::INT AS entry_no
    FROM readable_documents
)
SELECT
    doc_id, entry_no, pull_date, ticker, provider, pull_ts_utc,
    entry ->> 'option' AS option_symbol,
    TRY_CAST(entry ->> 'bid' AS DOUBLE) AS bid,
    TRY_CAST(round_even(TRY_CAST(entry ->> 'bid_size' AS DOUBLE), 0) AS INT) AS bid_size,
    TRY_CAST(entry ->> 'ask' AS DOUBLE) AS ask,
    TRY_CAST(round_even(TRY_CAST(entry ->> 'ask_size' AS DOUBLE), 0) AS INT) AS ask_size,
    TRY_CAST(entry ->> 'iv' AS DOUBLE) AS iv,
    TRY_CAST(round_even(TRY_CAST(entry ->> 'open_interest' AS DOUBLE), 0) AS INT) AS open_interest,
    TRY_CAST(round_even(TRY_CAST(entry ->> 'volume' AS DOUBLE), 0) AS INT) AS volume,
    TRY_CAST(entry ->> 'delta' AS DOUBLE) AS delta,
    TRY_CAST(entry ->> 'gamma' AS DOUBLE) AS gamma,
    TRY_CAST(entry ->> 'theta' AS DOUBLE) AS theta,
    TRY_CAST(entry ->> 'vega' AS DOUBLE) AS vega,
    TRY_CAST(entry ->> 'rho' AS DOUBLE) AS rho,
    TRY_CAST(entry ->> 'theo' AS DOUBLE) AS theo,
    TRY_CAST(entry ->> 'change' AS DOUBLE) AS price_change,
    TRY_CAST(entry ->> 'open' AS DOUBLE) AS opt_open,
    TRY_CAST(entry ->> 'high' AS DOUBLE) AS opt_high,
    TRY_CAST(entry ->> 'low' AS DOUBLE) AS opt_low,
    entry ->> 'tick' AS tick,
    TRY_CAST(entry ->> 'last_trade_price' AS DOUBLE) AS last_trade_price,
    entry ->> 'last_trade_time' AS last_trade_time,
    TRY_CAST(entry ->> 'percent_change' AS DOUBLE) AS percent_change,
    TRY_CAST(entry ->> 'prev_day_close' AS DOUBLE) AS prev_day_close,
    underlying_close, vendor_timestamp
FROM entries
WHERE (entry ->> 'option') IS NOT NULL
