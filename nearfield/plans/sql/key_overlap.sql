SELECT (SELECT count(DISTINCT ID) FROM geo_records) AS geo_ids,
       (SELECT count(DISTINCT ID) FROM label_records) AS label_ids,
       (SELECT count(*) FROM (SELECT DISTINCT ID FROM geo_records WHERE ID IS NOT NULL
                              INTERSECT SELECT DISTINCT ID FROM label_records WHERE ID IS NOT NULL)) AS shared_ids
