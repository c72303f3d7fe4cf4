SELECT q.* REPLACE (
    if(q.underlying_close > 0, q.underlying_close, coalesce(b.close, q.underlying_close))
        AS underlying_close)
FROM occ_decode q
LEFT JOIN bar_load b ON b.ticker = q.ticker AND b.trade_date = q.pull_date AND b.close > 0
