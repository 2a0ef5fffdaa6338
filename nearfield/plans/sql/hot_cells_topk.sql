WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
clean AS (
  SELECT ID, comuna, latitud AS east, longitud AS north FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY load_date, landed_at,
           comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1)

SELECT cell_x, cell_y, customers, comuna_count,
       CAST(row_number() OVER (ORDER BY customers DESC, cell_x, cell_y) AS INTEGER) AS cell_rank
FROM (SELECT CAST(floor(east / 50) AS BIGINT) AS cell_x, CAST(floor(north / 50) AS BIGINT) AS cell_y,
             count(*) AS customers, count(DISTINCT comuna) AS comuna_count FROM clean GROUP BY 1, 2)
ORDER BY customers DESC, cell_x, cell_y LIMIT 20
