SELECT count(*) AS total_rows,
       count(*) - count(DISTINCT ID) - max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS surplus_rows,
       count(*) FILTER (WHERE ID IS NULL) AS null_id, count(*) FILTER (WHERE comuna IS NULL) AS null_comuna,
       count(*) FILTER (WHERE latitud IS NULL) AS null_latitud,
       count(*) FILTER (WHERE longitud IS NULL) AS null_longitud,
       min(CASE WHEN NOT isnan(latitud) THEN latitud END) AS lat_min,
       max(CASE WHEN NOT isnan(latitud) THEN latitud END) AS lat_max,
       min(CASE WHEN NOT isnan(longitud) THEN longitud END) AS lon_min,
       max(CASE WHEN NOT isnan(longitud) THEN longitud END) AS lon_max,
       count(*) FILTER (WHERE ((latitud IS NOT NULL AND NOT (latitud BETWEEN 100000 AND 900000)) OR (longitud IS NOT NULL AND NOT (longitud BETWEEN 4500000 AND 9500000)))) AS out_of_range
FROM geo_records
