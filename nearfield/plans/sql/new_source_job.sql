SELECT event_id, ts, user_id, event_type, value, props, CAST(ts AS DATE) AS load_date
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts NULLS LAST, user_id NULLS LAST,
             event_type NULLS LAST, value NULLS LAST, props NULLS LAST) AS rn FROM events WHERE event_id IS NOT NULL)
WHERE rn = 1
