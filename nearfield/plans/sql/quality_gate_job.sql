WITH g AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE ID IS NULL) AS n_id, count(*) FILTER (WHERE comuna IS NULL) AS n_comuna,
         count(*) FILTER (WHERE latitud IS NULL) AS n_lat, count(*) FILTER (WHERE longitud IS NULL) AS n_lon,
         count(*) FILTER (WHERE ID IS NULL OR comuna IS NULL OR latitud IS NULL OR longitud IS NULL) AS n_any,
         count(DISTINCT ID) + max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS ids
  FROM geo_records),
l AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE ID IS NULL) AS n_id,
         count(*) FILTER (WHERE event IS NULL) AS n_event,
         count(*) FILTER (WHERE ID IS NULL OR event IS NULL) AS n_any,
         count(DISTINCT ID) + max(CASE WHEN ID IS NULL THEN 1 ELSE 0 END) AS ids
  FROM label_records),
types AS (SELECT table_name, column_name, data_type FROM information_schema.columns),
expected(table_name, column_name, data_type) AS (VALUES
  ('geo_records', 'ID', 'VARCHAR'), ('geo_records', 'comuna', 'VARCHAR'),
  ('geo_records', 'latitud', 'DOUBLE'), ('geo_records', 'longitud', 'DOUBLE'),
  ('label_records', 'ID', 'VARCHAR'), ('label_records', 'event', 'INTEGER')),
mismatch AS (
  SELECT e.table_name, max(CASE WHEN t.data_type IS DISTINCT FROM e.data_type THEN 1.0 ELSE 0.0 END) AS m
  FROM expected e LEFT JOIN types t ON t.table_name = e.table_name AND t.column_name = e.column_name
  GROUP BY e.table_name),
checks(table_name, check_name, observed, limit_value) AS (
  SELECT 'geo_records', 'null_rate_ID', CASE WHEN n > 0 THEN n_id / n ELSE 0 END, 0.05 FROM g
  UNION ALL SELECT 'geo_records', 'null_rate_comuna', CASE WHEN n > 0 THEN n_comuna / n ELSE 0 END, 0.05 FROM g
  UNION ALL SELECT 'geo_records', 'null_rate_latitud', CASE WHEN n > 0 THEN n_lat / n ELSE 0 END, 0.05 FROM g
  UNION ALL SELECT 'geo_records', 'null_rate_longitud', CASE WHEN n > 0 THEN n_lon / n ELSE 0 END, 0.05 FROM g
  UNION ALL SELECT 'geo_records', 'any_null_key_rate', CASE WHEN n > 0 THEN n_any / n ELSE 0 END, 0.05 FROM g
  UNION ALL SELECT 'geo_records', 'duplicate_rate', CASE WHEN n > 0 THEN (n - ids) / n ELSE 0 END, 0.01 FROM g
  UNION ALL SELECT 'geo_records', 'schema_mismatch', m, 0.0 FROM mismatch WHERE table_name = 'geo_records'
  UNION ALL SELECT 'label_records', 'null_rate_ID', CASE WHEN n > 0 THEN n_id / n ELSE 0 END, 0.05 FROM l
  UNION ALL SELECT 'label_records', 'null_rate_event', CASE WHEN n > 0 THEN n_event / n ELSE 0 END, 0.05 FROM l
  UNION ALL SELECT 'label_records', 'any_null_key_rate', CASE WHEN n > 0 THEN n_any / n ELSE 0 END, 0.05 FROM l
  UNION ALL SELECT 'label_records', 'duplicate_rate', CASE WHEN n > 0 THEN (n - ids) / n ELSE 0 END, 0.01 FROM l
  UNION ALL SELECT 'label_records', 'schema_mismatch', m, 0.0 FROM mismatch WHERE table_name = 'label_records')
SELECT table_name, check_name, CAST(observed AS DOUBLE) AS observed, CAST(limit_value AS DOUBLE) AS limit_value,
       observed > limit_value AS breached
FROM checks
