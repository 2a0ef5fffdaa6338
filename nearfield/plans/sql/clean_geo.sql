WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
clean AS (
  SELECT ID, comuna, latitud AS east, longitud AS north FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY load_date, landed_at,
           comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1)
SELECT * FROM clean
