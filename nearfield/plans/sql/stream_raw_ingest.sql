SELECT *,
       CASE WHEN ID IS NULL THEN 'null_id'
            WHEN latitud IS NULL OR longitud IS NULL THEN 'null_coordinate'
            WHEN NOT (latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000)
            THEN 'out_of_bounds' END AS reason
FROM geo_records
