WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000),
clean AS (
  SELECT ID, comuna, latitud AS east, longitud AS north FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY load_date, landed_at,
           comuna IS NULL, comuna, latitud, longitud) AS rn FROM valid) WHERE rn = 1),
sets AS (
  SELECT ID, list_sort(list(DISTINCT event)) AS events FROM label_records
  WHERE ID IS NOT NULL AND event IS NOT NULL GROUP BY ID),
points AS (
  SELECT c.ID, c.comuna, c.east, c.north, s.events FROM clean c JOIN sets s ON c.ID = s.ID)

, c AS (SELECT CAST(floor(east / 50) AS BIGINT) AS cx, CAST(floor(north / 50) AS BIGINT) AS cy, count(*) AS n
        FROM points GROUP BY 1, 2),
cand AS (SELECT count(*) AS k FROM points a JOIN points b ON a.ID < b.ID
         AND abs(floor(a.east / 50) - floor(b.east / 50)) <= 1
         AND abs(floor(a.north / 50) - floor(b.north / 50)) <= 1)
SELECT (SELECT count(*) FROM points) AS points,
       CAST((SELECT count(*) FROM points) * ((SELECT count(*) FROM points) - 1) / 2 AS BIGINT) AS naive_pairs,
       (SELECT k FROM cand) AS grid_candidates,
       coalesce((SELECT max(n) FROM c), 0) AS fullest_cell_points,
       (SELECT count(*) FROM c) AS occupied_cells
