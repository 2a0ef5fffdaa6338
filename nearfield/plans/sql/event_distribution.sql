SELECT event, count(*) AS label_rows FROM label_records GROUP BY event
