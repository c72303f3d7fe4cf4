WITH touched AS (
    SELECT DISTINCT pull_date, ticker FROM chain_stream_ingest WHERE doc_id IS NOT NULL
),
old_counts AS (SELECT pull_date, ticker, count(*) AS n FROM contract_facts GROUP BY ALL),
new_counts AS (SELECT pull_date, ticker, count(*) AS n FROM merged_facts GROUP BY ALL)
SELECT pull_date, ticker,
       coalesce(old_counts.n, 0) AS old_facts, coalesce(new_counts.n, 0) AS new_facts,
       was.spot AS old_spot, now.spot AS new_spot,
       was.net_gex AS old_net_gex, now.net_gex AS new_net_gex,
       was.max_pain_strike AS old_max_pain_strike, now.max_pain_strike AS new_max_pain_strike,
       was.pc_ratio AS old_pc_ratio, now.pc_ratio AS new_pc_ratio
FROM touched
LEFT JOIN old_counts USING (pull_date, ticker)
LEFT JOIN new_counts USING (pull_date, ticker)
LEFT JOIN daily_snapshot was USING (pull_date, ticker)
LEFT JOIN merged_snapshot now USING (pull_date, ticker)
