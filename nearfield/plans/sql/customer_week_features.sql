WITH geo AS (SELECT ID, comuna, latitud, longitud, load_date, landed_at FROM geo_records
  UNION ALL SELECT ID, comuna, latitud, longitud, load_date, landed_at FROM metro_geo_records),
labels AS (SELECT ID, event, load_date FROM label_records
  UNION ALL SELECT ID, event, load_date FROM metro_label_records),
valid AS (SELECT *, CAST(date_trunc('week', load_date) AS DATE) AS week_start FROM geo
  WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
clean AS (SELECT week_start, ID, comuna, latitud AS east, longitud AS north FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start, ID
         ORDER BY load_date, landed_at, comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1),
seen AS (SELECT week_start, ID, count(DISTINCT load_date) AS days_seen FROM valid GROUP BY ALL),
sets AS (SELECT CAST(date_trunc('week', load_date) AS DATE) AS week_start, ID, list_sort(list(DISTINCT event)) AS events
  FROM labels WHERE ID IS NOT NULL AND event IS NOT NULL GROUP BY ALL),
points AS (SELECT * FROM clean JOIN sets USING (week_start, ID)),
near AS (SELECT a.week_start, a.ID, count(*) FILTER (WHERE list_contains(b.events, 1)) AS n1,
  count(*) FILTER (WHERE list_contains(b.events, 2)) AS n2,
  min(sqrt((a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north))) AS nearest_m
  FROM clean a JOIN points b ON a.week_start = b.week_start AND a.ID <> b.ID
   AND (a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north) <= 2500
  GROUP BY ALL)
SELECT c.week_start, c.ID AS customer_id, c.comuna, s.days_seen, coalesce(l.events, []) AS events,
       coalesce(n.n1, 0) AS type1_neighbours, coalesce(n.n2, 0) AS type2_neighbours, n.nearest_m,
       CASE WHEN c.week_start < (SELECT max(week_start) FROM sets)
            THEN coalesce(list_contains(f.events, 1), false) END AS target
FROM clean c JOIN seen s USING (week_start, ID)
LEFT JOIN sets l USING (week_start, ID)
LEFT JOIN near n USING (week_start, ID)
LEFT JOIN sets f ON f.ID = c.ID AND f.week_start = c.week_start + 7
