SELECT load_date, comuna, count(DISTINCT ID) AS customers
FROM geo_records
WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000
  AND epoch(landed_at) < ((load_date - DATE '1970-01-01') + 3) * 86400
GROUP BY load_date, comuna
