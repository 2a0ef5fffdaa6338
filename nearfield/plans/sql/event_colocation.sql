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
         b.comuna AS nearby_comuna
  FROM points a JOIN points b ON a.ID < b.ID
   AND (a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north) <= 2500)

, combos AS (SELECT DISTINCT p.customer_id, p.nearby_customer_id, p.distance_m,
                    least(s.s, t.t) AS a, greatest(s.s, t.t) AS b
             FROM pairs p, unnest(p.customer_events) AS s(s), unnest(p.nearby_events) AS t(t))
SELECT CAST(a AS INTEGER) AS type_a, CAST(b AS INTEGER) AS type_b, count(*) AS pairs,
       avg(distance_m) AS avg_distance_m FROM combos GROUP BY a, b
