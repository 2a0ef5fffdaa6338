SELECT 'latitud' AS column_name, count(x) AS value_count, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, stddev_samp(x) AS stddev_value
FROM (SELECT CASE WHEN NOT isnan(latitud) THEN latitud END AS x FROM geo_records)
UNION ALL
SELECT 'longitud', count(x), min(x), max(x), avg(x), stddev_samp(x)
FROM (SELECT CASE WHEN NOT isnan(longitud) THEN longitud END AS x FROM geo_records)
