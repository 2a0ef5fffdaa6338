"""SQL access: the raw tables and the stored summary as temporary views.

Analysts who prefer SQL get the same tables the DataFrame operators use:
``geo_data`` (raw locations), ``labels_data`` (raw labels) and ``bi_data``
(the stored per-customer summary, every run). Views are lazy; a query on
them is planned by Catalyst like any DataFrame, with pruning and pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.sources import tables


def register_views(
    spark: SparkSession, root: str, summary: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Create or replace ``geo_data``, ``labels_data`` and ``bi_data``.

    ``summary`` defaults to the stored summary history under ``root``; pass
    a run's published summary (for example from ``history.read_history``)
    to query that instead.
    """
    views = {
        "geo_data": tables.read_geo(spark, root),
        "labels_data": tables.read_labels(spark, root),
        "bi_data": summary if summary is not None else tables.read_history(spark, root),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
