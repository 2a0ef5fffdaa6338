"""Positions within ordered groups, also of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def place_in_group(rows: DataFrame, group: str, order: Sequence[str | Column]) -> DataFrame:
    """Add ``place`` (from 0) in the order of its group, and ``size``, the group's number of rows.

    A window over the group would sort it whole in one task. Here the rows are
    sorted over many tasks, and each adds the rows of its group before its own.
    """
    spread = rows.checkpoint().withColumn("_tie", F.monotonically_increasing_id())  # equal rows need not share a task
    keys = [group, *order, "_tie"]
    ordered = spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie").checkpoint()
    ordered = ordered.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33))
    runs = ordered.groupBy(F.col(group).alias("_group"), "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_group",
        F.col("_part").alias("_run"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
    )
    placed = ordered.join(runs, (F.col("_part") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group")))
    return placed.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_group", "_run", "_shift")
