WITH j AS (SELECT g.comuna,
                  CASE WHEN NOT isnan(g.latitud) THEN g.latitud END AS x,
                  CASE WHEN NOT isnan(g.longitud) THEN g.longitud END AS y
           FROM label_records l JOIN geo_records g ON l.ID = g.ID WHERE l.event = 1),
s AS (SELECT comuna, avg(x) AS avg_lat, max(x) AS max_lat, min(x) AS min_lat,
       avg(y) AS avg_lon, max(y) AS max_lon, min(y) AS min_lon,
       count(*) AS event_count, max(x) - min(x) AS lat_range FROM j GROUP BY comuna),
n AS (SELECT *, avg(avg_lat) OVER () AS national_avg_lat FROM s)
SELECT *, floor((100.0 * abs(avg_lat - national_avg_lat) / national_avg_lat) * 100 + 0.5) / 100 AS deviation_pct
FROM n WHERE abs(avg_lat - national_avg_lat) / national_avg_lat > 0.10
ORDER BY deviation_pct DESC
