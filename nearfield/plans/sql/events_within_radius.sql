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

, j AS (SELECT c.ID, unnest(p.events) AS t,
               sqrt((c.east - p.east) * (c.east - p.east) + (c.north - p.north) * (c.north - p.north)) AS d
        FROM clean c JOIN points p ON c.ID <> p.ID
         AND (c.east - p.east) * (c.east - p.east) + (c.north - p.north) * (c.north - p.north) <= 2500)
SELECT ID AS customer_id, CAST(t AS INTEGER) AS event_type, count(*) AS count_events, avg(d) AS avg_distance
FROM j GROUP BY ID, t
