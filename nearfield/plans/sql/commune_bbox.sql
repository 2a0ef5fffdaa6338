SELECT comuna,
       min(CASE WHEN NOT isnan(latitud) THEN latitud END) AS min_lat,
       max(CASE WHEN NOT isnan(latitud) THEN latitud END) AS max_lat,
       min(CASE WHEN NOT isnan(longitud) THEN longitud END) AS min_lon,
       max(CASE WHEN NOT isnan(longitud) THEN longitud END) AS max_lon
FROM geo_records GROUP BY comuna
