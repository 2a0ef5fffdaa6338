WITH j AS (SELECT g.comuna, g.latitud AS x, g.longitud AS y
           FROM label_records l JOIN geo_records g ON l.ID = g.ID
           WHERE l.event = 1 AND g.latitud IS NOT NULL AND g.longitud IS NOT NULL
             AND NOT isnan(g.latitud) AND NOT isnan(g.longitud)),
hi AS (SELECT comuna, x, y FROM (SELECT *, row_number() OVER (PARTITION BY comuna ORDER BY x DESC, y) AS rn FROM j) WHERE rn = 1),
lo AS (SELECT comuna, x, y FROM (SELECT *, row_number() OVER (PARTITION BY comuna ORDER BY x, y) AS rn FROM j) WHERE rn = 1)
SELECT hi.comuna, hi.x AS max_lat, hi.y AS max_lat_lon, lo.x AS min_lat, lo.y AS min_lat_lon,
       sqrt((hi.x - lo.x) * (hi.x - lo.x) + (hi.y - lo.y) * (hi.y - lo.y)) AS distance_m
FROM hi JOIN lo ON hi.comuna IS NOT DISTINCT FROM lo.comuna
