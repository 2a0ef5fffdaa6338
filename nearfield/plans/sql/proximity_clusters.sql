WITH RECURSIVE valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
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
,
edges AS (SELECT customer_id AS a, nearby_customer_id AS b FROM pairs
          UNION ALL SELECT nearby_customer_id, customer_id FROM pairs),
walk(node, root) AS (SELECT a, a FROM edges
                     UNION SELECT e.b, w.root FROM walk w JOIN edges e ON e.a = w.node)
, label AS (SELECT node, min(root) AS cluster_id FROM walk GROUP BY node),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM label GROUP BY cluster_id),
edge_counts AS (SELECT l.cluster_id, count(*) AS cluster_pairs FROM pairs p JOIN label l ON p.customer_id = l.node
                GROUP BY l.cluster_id)
SELECT l.node AS customer_id, l.cluster_id, s.cluster_size, e.cluster_pairs
FROM label l JOIN sizes s USING (cluster_id) JOIN edge_counts e USING (cluster_id)
