WITH e AS (SELECT g.comuna, l.event, CASE WHEN NOT isnan(g.latitud) THEN g.latitud END AS x
           FROM label_records l JOIN geo_records g ON l.ID = g.ID WHERE l.event IN (1, 2)),
t2 AS (SELECT comuna, count(*) AS n, sum(count(*)) OVER () AS tot, dense_rank() OVER (ORDER BY count(*) DESC) AS r
       FROM e WHERE event = 2 GROUP BY comuna),
t1 AS (SELECT comuna, count(*) AS n, avg(x) AS m FROM e WHERE event = 1 GROUP BY comuna),
d AS (SELECT comuna, n, m, avg(m) OVER () AS nat FROM t1),
s AS (SELECT comuna, count(*) FILTER (WHERE event_type = 1) AS n1, count(*) FILTER (WHERE event_type = 2) AS n2
      FROM summary_history GROUP BY comuna),
c AS (SELECT comuna FROM summary_history UNION SELECT comuna FROM geo_records)
SELECT c.comuna, coalesce(t2.n, 0) AS total_type2_events, CAST(t2.r AS INTEGER) AS national_rank,
       floor((100.0 * t2.n / t2.tot) * 10000 + 0.5) / 10000 AS pct_of_national_total,
       coalesce(d.n, 0) AS type1_events,
       floor((100.0 * abs(d.m - d.nat) / d.nat) * 100 + 0.5) / 100 AS deviation_pct,
       coalesce(s.n1, 0) AS type1_count, coalesce(s.n2, 0) AS type2_count,
       CASE WHEN s.n1 > 0 THEN floor((s.n2 / s.n1) * 10000 + 0.5) / 10000 END AS type2_type1_ratio
FROM c LEFT JOIN t2 ON c.comuna IS NOT DISTINCT FROM t2.comuna
LEFT JOIN d ON c.comuna IS NOT DISTINCT FROM d.comuna
LEFT JOIN s ON c.comuna IS NOT DISTINCT FROM s.comuna
