SELECT * FROM geo_records WHERE latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000
