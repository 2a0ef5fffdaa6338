WITH c AS (SELECT comuna, count(*) FILTER (WHERE event_type = 1) AS type1_count,
                  count(*) FILTER (WHERE event_type = 2) AS type2_count
           FROM summary_history GROUP BY comuna)
SELECT comuna, type1_count, type2_count,
       CASE WHEN type1_count > 0 THEN floor((type2_count / type1_count) * 10000 + 0.5) / 10000 END AS type2_type1_ratio
FROM c ORDER BY type2_type1_ratio DESC NULLS LAST
