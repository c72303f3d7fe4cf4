SELECT ticker, sum(put_oi)::BIGINT AS put_oi, sum(call_oi)::BIGINT AS call_oi
FROM put_call_ratio
GROUP BY ticker
