WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000)

SELECT CAST(days_seen AS INTEGER) AS days_seen, count(*) AS customers
FROM (SELECT ID, count(DISTINCT load_date) AS days_seen FROM valid GROUP BY ID) GROUP BY days_seen
