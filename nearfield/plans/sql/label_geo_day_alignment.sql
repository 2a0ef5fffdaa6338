WITH valid AS (SELECT * FROM geo_records WHERE ID IS NOT NULL AND latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000)

, days AS (SELECT load_date FROM label_records UNION SELECT load_date FROM geo_records),
lab AS (SELECT DISTINCT load_date, ID FROM label_records WHERE ID IS NOT NULL AND event IS NOT NULL),
loc AS (SELECT DISTINCT load_date, ID FROM valid),
c AS (SELECT lab.load_date, count(*) AS label_ids, count(loc.ID) AS located_ids
      FROM lab LEFT JOIN loc ON lab.load_date = loc.load_date AND lab.ID = loc.ID GROUP BY lab.load_date)
SELECT d.load_date, coalesce(c.label_ids, 0) AS label_ids, coalesce(c.located_ids, 0) AS located_ids,
       CASE WHEN coalesce(c.label_ids, 0) > 0 THEN c.located_ids / c.label_ids END AS located_share
FROM days d LEFT JOIN c ON d.load_date = c.load_date
