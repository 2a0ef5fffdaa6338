SELECT 'geo_records' AS table_name, count(*) AS total_rows,
       count(DISTINCT ID) + max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS distinct_ids,
       count(*) - count(DISTINCT ID) - max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS surplus_rows
FROM geo_records
UNION ALL
SELECT 'label_records', count(*), count(DISTINCT ID) + max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT ID) - max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END)
FROM label_records
