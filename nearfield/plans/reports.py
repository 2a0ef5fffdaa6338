"""Reports that analysts ask in SQL over the views ``bi_data``, ``labels_data`` and ``geo_data``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Labels are counted per customer before they meet the locations, so repeats
# multiply without a row for each combination.
COMMUNE_REPORT = """
WITH labelled AS (
  SELECT ID, count_if(event = 1) AS type1, count_if(event = 2) AS type2
  FROM labels_data WHERE ID IS NOT NULL AND event IN (1, 2) GROUP BY ID
),
located AS (
  SELECT comuna, nanvl(latitud, NULL) AS east, type1, type2
  FROM geo_data JOIN labelled USING (ID)
),
events AS (
  SELECT comuna, sum(type1) AS type1_events, sum(type2) AS type2_events,
         sum(east * type1) / nullif(sum(if(east IS NOT NULL, type1, 0)), 0) AS mean_east
  FROM located GROUP BY comuna
),
ranked AS (
  SELECT comuna, dense_rank() OVER (ORDER BY type2_events DESC) AS national_rank,
         floor(100D * type2_events / sum(type2_events) OVER () * 10000 + 0.5) / 10000D AS pct_of_national_total
  FROM events WHERE type2_events > 0
),
deviating AS (
  SELECT comuna, floor(100 * abs(mean_east - avg(mean_east) OVER ()) / avg(mean_east) OVER () * 100 + 0.5) / 100D AS deviation_pct
  FROM events WHERE type1_events > 0
),
stored AS (
  SELECT comuna, count_if(event_type = 1) AS type1_count, count_if(event_type = 2) AS type2_count FROM bi_data GROUP BY comuna
),
communes AS (SELECT comuna FROM bi_data UNION SELECT comuna FROM geo_data)
SELECT c.comuna,
       coalesce(e.type2_events, 0) AS total_type2_events,
       r.national_rank,
       r.pct_of_national_total,
       coalesce(e.type1_events, 0) AS type1_events,
       d.deviation_pct,
       coalesce(s.type1_count, 0) AS type1_count,
       coalesce(s.type2_count, 0) AS type2_count,
       floor(s.type2_count / nullif(s.type1_count, 0) * 10000 + 0.5) / 10000D AS type2_type1_ratio
FROM communes c
LEFT JOIN events e ON c.comuna <=> e.comuna
LEFT JOIN ranked r ON c.comuna <=> r.comuna
LEFT JOIN deviating d ON c.comuna <=> d.comuna
LEFT JOIN stored s ON c.comuna <=> s.comuna
"""


def commune_sql_report(spark: SparkSession) -> DataFrame:
    """Per commune: event ranking, geographic deviation and event ratio side by side."""
    return spark.sql(COMMUNE_REPORT)
