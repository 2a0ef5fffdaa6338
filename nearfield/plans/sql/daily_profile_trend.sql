SELECT load_date, count(*) AS total_rows, count(*) FILTER (WHERE ID IS NULL) AS null_id,
       count(*) FILTER (WHERE ((latitud IS NOT NULL AND NOT (latitud BETWEEN 100000 AND 900000)) OR (longitud IS NOT NULL AND NOT (longitud BETWEEN 4500000 AND 9500000)))) AS out_of_range,
       count(*) - count(DISTINCT ID) - max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS surplus_rows,
       count(*) FILTER (WHERE epoch(landed_at) >= ((load_date - DATE '1970-01-01') + 1) * 86400 + 6 * 3600) AS late_rows
FROM geo_records GROUP BY load_date
