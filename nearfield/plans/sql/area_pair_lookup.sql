WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
clean AS (
  SELECT ID, comuna, latitud AS east, longitud AS north FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY load_date, landed_at,
           comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1),
sets AS (
  SELECT ID, list_sort(list(DISTINCT event)) AS events FROM label_records
  WHERE ID IS NOT NULL AND event IS NOT NULL GROUP BY ID),
points AS (
  SELECT c.ID, c.comuna, c.east, c.north, s.events FROM clean c JOIN sets s ON c.ID = s.ID),
pairs AS (
  SELECT a.ID AS customer_id, a.east AS east_m, a.north AS north_m, a.comuna,
         a.events AS customer_events, b.ID AS nearby_customer_id, b.events AS nearby_events,
         sqrt((a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north))
           AS distance_m,
         b.east AS nearby_east_m, b.north AS nearby_north_m
  FROM points a JOIN points b ON a.ID < b.ID
   AND (a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north) <= 2500),
span AS (SELECT min(east_m) AS w, max(east_m) AS e, min(north_m) AS s, max(north_m) AS n FROM pairs),
area AS (SELECT w + (e - w) / 4 AS west, e - (e - w) / 4 AS east, s + (n - s) / 4 AS south, n - (n - s) / 4 AS north FROM span)
SELECT customer_id, nearby_customer_id, east_m, north_m, nearby_east_m, nearby_north_m, distance_m
FROM pairs, area
WHERE (east_m BETWEEN west AND east AND north_m BETWEEN south AND north)
   OR (nearby_east_m BETWEEN west AND east AND nearby_north_m BETWEEN south AND north)
