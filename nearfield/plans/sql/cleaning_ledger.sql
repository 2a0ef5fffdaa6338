WITH g AS (SELECT count(*) AS rows_in,
                  count(*) FILTER (WHERE NOT coalesce(latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000, false)) AS dropped_bounds,
                  count(*) FILTER (WHERE coalesce(latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000, false) AND ID IS NULL) AS dropped_null_key,
                  count(DISTINCT ID) FILTER (WHERE coalesce(latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000, false)) AS rows_out
           FROM geo_records),
l AS (SELECT count(*) AS rows_in,
             count(*) FILTER (WHERE ID IS NULL OR event IS NULL) AS dropped_null_key,
             count(DISTINCT ID) FILTER (WHERE ID IS NOT NULL AND event IS NOT NULL) AS rows_out
      FROM label_records)
SELECT 'geo_records' AS table_name, rows_in, dropped_bounds, dropped_null_key,
       rows_in - dropped_bounds - dropped_null_key - rows_out AS dropped_duplicate, rows_out FROM g
UNION ALL
SELECT 'label_records', rows_in, 0, dropped_null_key, rows_in - dropped_null_key - rows_out,
       rows_out FROM l
