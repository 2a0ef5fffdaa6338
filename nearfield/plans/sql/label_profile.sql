SELECT count(*) AS total_rows,
       count(*) - count(DISTINCT ID) - max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS surplus_rows,
       count(*) FILTER (WHERE ID IS NULL) AS null_id, count(*) FILTER (WHERE event IS NULL) AS null_event,
       count(*) FILTER (WHERE event = 1) AS type1_rows, count(*) FILTER (WHERE event = 2) AS type2_rows,
       count(*) FILTER (WHERE event IS NOT NULL AND event NOT IN (1, 2)) AS other_rows
FROM label_records
