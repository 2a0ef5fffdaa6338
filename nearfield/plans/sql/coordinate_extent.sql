SELECT min(CASE WHEN NOT isnan(latitud) THEN latitud END) AS lat_min,
       max(CASE WHEN NOT isnan(latitud) THEN latitud END) AS lat_max,
       min(CASE WHEN NOT isnan(longitud) THEN longitud END) AS lon_min,
       max(CASE WHEN NOT isnan(longitud) THEN longitud END) AS lon_max
FROM geo_records
