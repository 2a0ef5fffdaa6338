WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
clean AS (
  SELECT ID, comuna, latitud AS east, longitud AS north FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY load_date, landed_at,
           comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1),
sets AS (
  SELECT ID, list_sort(list(DISTINCT event)) AS events FROM label_records
  WHERE ID IS NOT NULL AND event IS NOT NULL GROUP BY ID),
points AS (
  SELECT c.ID, c.comuna, c.east, c.north, s.events FROM clean c JOIN sets s ON c.ID = s.ID)

SELECT a.ID AS customer_id, b.ID AS nearby_customer_id,
       abs(a.east - b.east) + abs(a.north - b.north) AS distance_m
FROM points a JOIN points b ON a.ID < b.ID AND abs(a.east - b.east) + abs(a.north - b.north) <= 50
