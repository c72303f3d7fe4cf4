WITH traded AS (
    SELECT *, unnest(['month', 'quarter', 'year']) AS grain
    FROM contract_facts
    WHERE pull_date IN (SELECT date_key FROM trading_calendar WHERE is_trading_day)
)
SELECT ticker, grain, date_trunc(grain, pull_date)::DATE AS period_start,
       count(DISTINCT pull_date) AS days_observed, count(DISTINCT option_symbol) AS contracts,
       sum(volume)::BIGINT AS total_volume,
       sum(if(option_type = 'call', volume, 0))::BIGINT AS call_volume,
       sum(if(option_type = 'put', volume, 0))::BIGINT AS put_volume,
       coalesce(sum(volume * mid_price * 100), 0) AS premium
FROM traded
GROUP BY ALL
