WITH r AS (SELECT 'geo' AS source, file_id, count(*) AS n FROM geo_records GROUP BY file_id
           UNION ALL SELECT 'labels', file_id, count(*) FROM label_records GROUP BY file_id)
SELECT l.file_id, l.source, l.load_date, l.row_count, coalesce(r.n, 0) AS actual_rows,
       CASE WHEN l.row_count IS NULL THEN 'no_manifest'
            WHEN l.row_count = coalesce(r.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM landings l LEFT JOIN r ON l.source = r.source AND l.file_id = r.file_id
