SELECT ID, list_sort(list(DISTINCT event)) AS events, min(landed_at) AS first_landed_at
FROM label_records WHERE ID IS NOT NULL AND event IS NOT NULL GROUP BY ID
