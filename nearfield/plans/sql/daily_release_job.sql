WITH days AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2025-03-03', DATE '2025-03-31', INTERVAL 1 DAY) t(d)),
geo AS (SELECT ID, comuna, latitud, longitud, load_date, landed_at FROM geo_records
  UNION ALL SELECT ID, comuna, latitud, longitud, load_date, landed_at FROM metro_geo_records),
labels AS (SELECT ID, event, load_date, landed_at FROM label_records
  UNION ALL SELECT ID, event, load_date, landed_at FROM metro_label_records),
-- version 0: rows that landed before 06:00 UTC of the next day; version 1: all rows
versions AS (SELECT unnest([0, 1]) AS version),
valid AS (SELECT version, geo.* FROM geo, versions
  WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000
    AND (version = 1 OR epoch(landed_at) < epoch(load_date) + 108000)),
clean AS (SELECT version, load_date, ID, comuna, latitud AS east, longitud AS north FROM (
  SELECT *, row_number() OVER (PARTITION BY version, load_date, ID
         ORDER BY landed_at, comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1),
sets AS (SELECT version, load_date, ID, list_sort(list(DISTINCT event)) AS events FROM labels, versions
  WHERE ID IS NOT NULL AND event IS NOT NULL AND (version = 1 OR epoch(landed_at) < epoch(load_date) + 108000)
  GROUP BY ALL),
points AS (SELECT clean.*, events FROM clean JOIN sets USING (version, load_date, ID)),
pairs AS (SELECT a.version, a.load_date, a.ID AS customer_id, a.comuna, a.events,
  sqrt((a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north)) AS d
  FROM points a JOIN points b ON a.version = b.version AND a.load_date = b.load_date AND a.ID < b.ID
   AND (a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north) <= 2500),
summary AS (SELECT version, load_date, customer_id, any_value(comuna) AS comuna, unnest(any_value(events)) AS event_type,
  count(*) AS n, avg(d) AS mean, min(d) AS least FROM pairs GROUP BY version, load_date, customer_id),
measured AS (SELECT run_date,
  (SELECT count(*) FROM geo WHERE load_date = run_date AND epoch(landed_at) < epoch(load_date) + 108000) AS locations,
  (SELECT count(*) FROM labels WHERE load_date = run_date AND epoch(landed_at) < epoch(load_date) + 108000) AS labelled,
  (SELECT count(*) FROM clean WHERE version = 0 AND load_date = run_date) AS staged_customers,
  (SELECT count(*) FROM pairs WHERE version = 0 AND load_date = run_date) AS pairs,
  (SELECT count(*) FROM summary WHERE version = 0 AND load_date = run_date) AS summary_rows,
  (SELECT count(*) FROM summary WHERE version = 0 AND load_date = run_date AND comuna IS NULL) AS nulls
  FROM days),
judged AS (SELECT *, CASE WHEN summary_rows = 0 THEN 0.0 ELSE CAST(nulls AS DOUBLE) / summary_rows END AS null_rate FROM measured),
decided AS (SELECT *, CASE WHEN locations = 0 THEN 'missing_locations' WHEN labelled = 0 THEN 'missing_labels'
  WHEN null_rate > 0.05 THEN 'quality_breach' ELSE 'published' END AS status FROM judged)
SELECT run_date, staged_customers, pairs, summary_rows, null_rate, status,
       CAST(coalesce(sum(summary_rows) FILTER (WHERE status = 'published') OVER (
         PARTITION BY date_trunc('week', run_date) ORDER BY run_date), 0) AS BIGINT) AS week_rows
FROM decided
