WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000)

, f AS (SELECT ID, comuna, latitud, longitud, count(*) AS frequency,
               min((load_date, landed_at, comuna IS NULL, comuna, latitud, longitud)) AS first_seen
        FROM valid GROUP BY ID, comuna, latitud, longitud)
SELECT ID, comuna, latitud AS east, longitud AS north, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY frequency DESC, first_seen) AS rn FROM f)
WHERE rn = 1
