SELECT *
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM chain_documents)
WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.data.options') = 'ARRAY'
