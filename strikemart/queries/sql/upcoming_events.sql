SELECT (row_number() OVER (ORDER BY event_date, event_type NULLS LAST, event_name NULLS LAST,
                                    impact NULLS LAST))::INT AS event_no,
       event_date, event_type, event_name, impact
FROM macro_events
WHERE event_date - DATE '2026-04-23' BETWEEN 0 AND 14
