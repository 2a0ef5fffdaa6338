WITH c AS (SELECT g.comuna, count(*) AS n FROM label_records l JOIN geo_records g ON l.ID = g.ID
           WHERE l.event = 2 GROUP BY g.comuna),
t AS (SELECT comuna, n, sum(n) OVER () AS tot FROM c)
SELECT comuna, n AS total_type2_events,
       CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS national_rank,
       floor((100.0 * n / tot) * 10000 + 0.5) / 10000 AS pct_of_national_total
FROM t ORDER BY n DESC, comuna NULLS LAST LIMIT 20
