WITH ok AS (SELECT * FROM geo_records
            WHERE epoch(landed_at) < ((load_date - DATE '1970-01-01') + 3) * 86400)
SELECT load_date, count(*) AS total_rows, count(*) FILTER (WHERE ID IS NULL) AS null_id,
       count(*) FILTER (WHERE (latitud IS NOT NULL AND NOT (latitud BETWEEN 100000 AND 900000))
                          OR (longitud IS NOT NULL AND NOT (longitud BETWEEN 4500000 AND 9500000)))
         AS out_of_range,
       count(DISTINCT ID) AS distinct_ids
FROM ok GROUP BY load_date
