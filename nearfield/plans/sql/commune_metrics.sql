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

, lab AS (SELECT comuna, count(*) AS labelled_customers FROM points GROUP BY comuna),
members AS (SELECT customer_id AS m, comuna AS c FROM pairs UNION ALL
            SELECT nearby_customer_id, nearby_comuna FROM pairs),
paired AS (SELECT c, count(DISTINCT m) AS paired_customers FROM members GROUP BY c),
pc AS (SELECT comuna AS c, distance_m FROM pairs
       UNION ALL SELECT nearby_comuna, distance_m FROM pairs
       WHERE nearby_comuna IS DISTINCT FROM comuna),
ps AS (SELECT c, count(*) AS pair_count, avg(distance_m) AS avg_distance_m FROM pc GROUP BY c)
SELECT lab.comuna, labelled_customers, coalesce(paired_customers, 0) AS paired_customers,
       coalesce(pair_count, 0) AS pair_count, avg_distance_m
FROM lab LEFT JOIN paired ON lab.comuna IS NOT DISTINCT FROM paired.c
LEFT JOIN ps ON lab.comuna IS NOT DISTINCT FROM ps.c
