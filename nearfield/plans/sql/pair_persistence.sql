WITH dvalid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL
                  AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
dclean AS (SELECT load_date, ID, latitud AS east, longitud AS north FROM (
  SELECT *, row_number() OVER (PARTITION BY load_date, ID ORDER BY landed_at, comuna IS NULL,
         comuna, latitud, longitud) AS rn FROM dvalid) WHERE rn = 1),
labelled AS (SELECT DISTINCT ID FROM label_records WHERE ID IS NOT NULL AND event IS NOT NULL),
p AS (SELECT c.* FROM dclean c JOIN labelled l ON c.ID = l.ID),
pairs AS (SELECT a.load_date, a.ID AS customer_id, b.ID AS nearby_customer_id,
  sqrt((a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north)) AS d
  FROM p a JOIN p b ON a.load_date = b.load_date AND a.ID < b.ID
   AND (a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north) <= 2500)
SELECT customer_id, nearby_customer_id, count(*) AS days_close, min(load_date) AS first_day,
       max(load_date) AS last_day, min(d) AS min_distance_m
FROM pairs GROUP BY customer_id, nearby_customer_id
