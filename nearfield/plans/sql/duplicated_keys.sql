SELECT 'geo_records' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_ids
FROM (SELECT ID, count(*) AS n FROM geo_records GROUP BY ID)
UNION ALL
SELECT 'label_records', count(*) FILTER (WHERE n > 1) FROM (SELECT ID, count(*) AS n FROM label_records GROUP BY ID)
