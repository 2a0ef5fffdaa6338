WITH c AS (SELECT g.comuna, count(*) AS n FROM label_records l JOIN geo_records g ON l.ID = g.ID
           WHERE l.event = 2 GROUP BY g.comuna)
SELECT comuna, n AS total_type2_events, CAST(sum(n) OVER () AS BIGINT) AS national_total FROM c
