SELECT ID, event, count(*) AS label_rows FROM label_records WHERE ID IS NOT NULL GROUP BY ID, event
