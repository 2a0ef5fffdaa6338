WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000)

, w AS (SELECT DISTINCT CAST(date_trunc('week', load_date) AS DATE) AS week_start, ID FROM valid)
SELECT a.week_start, count(*) AS customers, count(b.ID) AS retained, count(b.ID) / count(*) AS retention
FROM w a LEFT JOIN w b ON b.week_start = a.week_start + 7 AND a.ID = b.ID GROUP BY a.week_start
