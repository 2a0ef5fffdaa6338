WITH t AS (
  SELECT 'geo_records' AS table_name, (SELECT count(*) FROM geo_records) AS row_count
  UNION ALL SELECT 'label_records', (SELECT count(*) FROM label_records)
  UNION ALL SELECT 'landings', (SELECT count(*) FROM landings)
  UNION ALL SELECT 'summary_history', (SELECT count(*) FROM summary_history)
  UNION ALL SELECT 'commune_boxes', (SELECT count(*) FROM commune_boxes))
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(c.data_type) END AS data_type,
       t.row_count
FROM information_schema.columns c JOIN t ON c.table_name = t.table_name
