WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000)

, pos AS (SELECT ID, latitud AS x, longitud AS y, count(*) AS n FROM valid GROUP BY ID, latitud, longitud),
per AS (SELECT ID, sum(n) AS valid_rows, count(*) AS positions FROM pos GROUP BY ID HAVING count(*) >= 2),
spread AS (SELECT a.ID, max(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS max_spread_m
           FROM pos a JOIN pos b ON a.ID = b.ID GROUP BY a.ID),
sd AS (SELECT ID, max(k) > 1 AS same_day FROM (
         SELECT ID, load_date, count(DISTINCT (latitud, longitud)) AS k FROM valid GROUP BY ID, load_date)
       GROUP BY ID)
SELECT per.ID, CAST(valid_rows AS BIGINT) AS valid_rows, positions, max_spread_m, same_day
FROM per JOIN spread USING (ID) JOIN sd USING (ID)
