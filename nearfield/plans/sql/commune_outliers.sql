WITH u AS (SELECT ID, comuna, latitud, longitud FROM geo_records
           WHERE comuna IS NOT NULL AND latitud IS NOT NULL AND longitud IS NOT NULL
             AND NOT isnan(latitud) AND NOT isnan(longitud)),
q AS (SELECT comuna, quantile_cont(latitud, 0.25) AS x1, quantile_cont(latitud, 0.75) AS x3,
             quantile_cont(longitud, 0.25) AS y1, quantile_cont(longitud, 0.75) AS y3
      FROM u GROUP BY comuna),
f AS (SELECT comuna, x1 - 1.5 * (x3 - x1) AS lx, x3 + 1.5 * (x3 - x1) AS ux,
             y1 - 1.5 * (y3 - y1) AS ly, y3 + 1.5 * (y3 - y1) AS uy FROM q)
SELECT u.ID, u.comuna, u.latitud, u.longitud,
       CASE WHEN u.latitud < lx OR u.latitud > ux THEN 'latitud' ELSE 'longitud' END AS axis,
       CASE WHEN u.latitud < lx OR u.latitud > ux THEN lx ELSE ly END AS lower_fence,
       CASE WHEN u.latitud < lx OR u.latitud > ux THEN ux ELSE uy END AS upper_fence
FROM u JOIN f USING (comuna)
WHERE u.latitud < lx OR u.latitud > ux OR u.longitud < ly OR u.longitud > uy
