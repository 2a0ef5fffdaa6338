WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000)

, f AS (SELECT ID, latitud AS x, longitud AS y FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY
          load_date, landed_at, comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1),
l AS (SELECT ID, latitud AS x, longitud AS y FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY
          load_date DESC, landed_at DESC, comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1),
d AS (SELECT ID, count(DISTINCT load_date) AS days_seen FROM valid GROUP BY ID)
SELECT d.ID, days_seen, f.x AS first_east, f.y AS first_north, l.x AS latest_east, l.y AS latest_north,
       sqrt((l.x - f.x) * (l.x - f.x) + (l.y - f.y) * (l.y - f.y)) AS displacement_m
FROM d JOIN f USING (ID) JOIN l USING (ID)
