WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000)

SELECT load_date, CAST(floor(latitud / 50) AS BIGINT) AS cell_x, CAST(floor(longitud / 50) AS BIGINT) AS cell_y,
       count(DISTINCT ID) AS customers, count(*) AS records
FROM valid GROUP BY 1, 2, 3
