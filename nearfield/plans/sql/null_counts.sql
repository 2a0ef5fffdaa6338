SELECT 'geo_records' AS table_name, column_name, null_count FROM (
  SELECT count(*) FILTER (WHERE ID IS NULL) AS "ID", count(*) FILTER (WHERE comuna IS NULL) AS comuna,
         count(*) FILTER (WHERE latitud IS NULL) AS latitud, count(*) FILTER (WHERE longitud IS NULL) AS longitud,
         count(*) FILTER (WHERE load_date IS NULL) AS load_date,
         count(*) FILTER (WHERE landed_at IS NULL) AS landed_at, count(*) FILTER (WHERE file_id IS NULL) AS file_id
  FROM geo_records) UNPIVOT (null_count FOR column_name IN ("ID", comuna, latitud, longitud, load_date, landed_at, file_id))
UNION ALL
SELECT 'label_records', column_name, null_count FROM (
  SELECT count(*) FILTER (WHERE ID IS NULL) AS "ID", count(*) FILTER (WHERE event IS NULL) AS event,
         count(*) FILTER (WHERE load_date IS NULL) AS load_date,
         count(*) FILTER (WHERE landed_at IS NULL) AS landed_at, count(*) FILTER (WHERE file_id IS NULL) AS file_id
  FROM label_records) UNPIVOT (null_count FOR column_name IN ("ID", event, load_date, landed_at, file_id))
