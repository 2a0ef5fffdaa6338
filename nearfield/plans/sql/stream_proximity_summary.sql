WITH geo AS (SELECT ID, comuna, latitud, longitud, load_date, landed_at FROM geo_records
  UNION ALL SELECT ID, comuna, latitud, longitud, load_date, landed_at FROM metro_geo_records),
labels AS (SELECT ID, event, load_date, landed_at FROM label_records
  UNION ALL SELECT ID, event, load_date, landed_at FROM metro_label_records),
valid AS (SELECT * FROM geo
  WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
clean AS (SELECT load_date, ID, comuna, latitud AS east, longitud AS north FROM (
  SELECT *, row_number() OVER (PARTITION BY load_date, ID
         ORDER BY landed_at, comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1),
sets AS (SELECT load_date, ID, list_sort(list(DISTINCT event)) AS events FROM labels
  WHERE ID IS NOT NULL AND event IS NOT NULL
  GROUP BY ALL),
points AS (SELECT clean.*, events FROM clean JOIN sets USING (load_date, ID)),
pairs AS (SELECT a.load_date, a.ID AS customer_id, a.comuna, a.events,
  sqrt((a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north)) AS d
  FROM points a JOIN points b ON a.load_date = b.load_date AND a.ID < b.ID
   AND (a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north) <= 2500),
summary AS (SELECT load_date, customer_id, any_value(comuna) AS comuna, unnest(any_value(events)) AS event_type,
  count(*) AS n, avg(d) AS mean, min(d) AS least FROM pairs GROUP BY load_date, customer_id)
SELECT customer_id, comuna, CAST(event_type AS INTEGER) AS event_type, n AS nearby_count,
       floor(mean * 100 + 0.5) / 100 AS avg_distance_m, floor(least * 100 + 0.5) / 100 AS min_distance_m,
       load_date AS processing_date, CAST(date_trunc('week', load_date) AS DATE) AS week_start
FROM summary
