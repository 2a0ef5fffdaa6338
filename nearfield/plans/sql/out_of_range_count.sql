SELECT count(*) FILTER (WHERE ((latitud IS NOT NULL AND NOT (latitud BETWEEN 100000 AND 900000)) OR (longitud IS NOT NULL AND NOT (longitud BETWEEN 4500000 AND 9500000)))) AS out_of_range FROM geo_records
