SELECT g.ID AS customer_id, g.latitud, g.longitud, g.comuna,
       b.min_east, b.max_east, b.min_north, b.max_north
FROM geo_records g JOIN commune_boxes b ON g.comuna = b.comuna
WHERE (NOT isnan(g.latitud) AND (g.latitud < b.min_east OR g.latitud > b.max_east))
   OR (NOT isnan(g.longitud) AND (g.longitud < b.min_north OR g.longitud > b.max_north))
