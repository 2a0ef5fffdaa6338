WITH dvalid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
dclean AS (SELECT load_date, ID, comuna, latitud AS east, longitud AS north FROM (
  SELECT *, row_number() OVER (PARTITION BY load_date, ID ORDER BY landed_at, comuna IS NULL,
         comuna, latitud, longitud) AS rn FROM dvalid) WHERE rn = 1),
dsets AS (SELECT load_date, ID, list_sort(list(DISTINCT event)) AS events FROM label_records
  WHERE ID IS NOT NULL AND event IS NOT NULL GROUP BY load_date, ID),
dpoints AS (SELECT c.*, s.events FROM dclean c JOIN dsets s ON c.load_date = s.load_date AND c.ID = s.ID),
dpairs AS (SELECT a.load_date, a.ID AS customer_id, a.comuna, a.events,
  sqrt((a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north)) AS d
  FROM dpoints a JOIN dpoints b ON a.load_date = b.load_date AND a.ID < b.ID
   AND (a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north) <= 2500),
dper AS (SELECT load_date, customer_id, any_value(comuna) AS comuna, any_value(events) AS events,
  count(*) AS n, avg(d) AS a, min(d) AS m, max(d) AS x FROM dpairs GROUP BY load_date, customer_id)
SELECT customer_id, comuna, CAST(unnest(events) AS INTEGER) AS event_type, n AS nearby_count,
       floor((a) * 100 + 0.5) / 100 AS avg_distance_m, floor((m) * 100 + 0.5) / 100 AS min_distance_m,
       load_date AS processing_date, CAST(date_trunc('week', load_date) AS DATE) AS week_start
FROM dper WHERE load_date BETWEEN DATE '2025-03-03' AND DATE '2025-03-30'
