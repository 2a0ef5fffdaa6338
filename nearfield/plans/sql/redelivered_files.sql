WITH r AS (SELECT 'geo' AS source, file_id, count(*) AS n FROM geo_records GROUP BY file_id
           UNION ALL SELECT 'labels', file_id, count(*) FROM label_records GROUP BY file_id),
f AS (SELECT *, row_number() OVER (PARTITION BY source, file_path ORDER BY landed_at, file_id) AS k
      FROM landings)
SELECT f.source, f.file_path, count(*) AS deliveries, min(f.landed_at) AS first_landed_at,
       max(f.landed_at) AS last_landed_at,
       CAST(coalesce(sum(CASE WHEN k > 1 THEN r.n ELSE 0 END), 0) AS BIGINT) AS repeat_rows
FROM f LEFT JOIN r ON f.source = r.source AND f.file_id = r.file_id
GROUP BY f.source, f.file_path HAVING count(*) > 1
