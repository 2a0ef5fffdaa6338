SELECT load_date, ID, comuna, latitud AS east, longitud AS north FROM (
  SELECT *, row_number() OVER (PARTITION BY load_date, ID ORDER BY landed_at, comuna IS NULL,
         comuna, latitud, longitud) AS rn
  FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000
    AND load_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-30') WHERE rn = 1
