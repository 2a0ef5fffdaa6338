"""Partitioned Parquet history: run-date partitions, week reads, as-of reads.

Layout: ``<root>/week_start=YYYY-MM-DD/processing_date=YYYY-MM-DD/part-*.parquet``.
A run owns exactly one ``processing_date`` partition. Writing a run targets
that partition's own folder in overwrite mode, so a rerun replaces only its
date, other dates are never touched, and a rerun that produces no rows
still replaces the earlier rows (a dynamic partition overwrite of an empty
DataFrame would leave them in place).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.functions import iso_week_label

ROWS_PER_FILE = 2_000_000
PARTITION_COLUMNS = ("week_start", "processing_date")


def monday_of(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def run_partition_path(root: str, run_date: str | dt.date) -> str:
    d = as_date(run_date)
    return f"{root.rstrip('/')}/week_start={monday_of(d).isoformat()}/processing_date={d.isoformat()}"


def write_run(df: DataFrame, root: str, run_date: str | dt.date) -> str:
    """Replace one run date's partition with the rows of ``df``.

    ``df`` may carry the partition columns; they are dropped from the files
    and restored from the folder names on read.
    """
    path = run_partition_path(root, run_date)
    data = df.drop(*[c for c in PARTITION_COLUMNS if c in df.columns])
    data.write.mode("overwrite").parquet(path)
    return path


def write_runs(df: DataFrame, root: str) -> None:
    """Write many run dates at once, replacing only the partitions present in ``df``.

    Rows are dealt out by date first, in parts of even size, so that a date
    gets as many files as its rows need and not one from every task.
    """
    (
        df.hint("rebalance", "processing_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All runs as one table; partition folders become date columns."""
    return spark.read.option("mergeSchema", "true").parquet(root)


def read_run(spark: SparkSession, root: str, run_date: str | dt.date) -> DataFrame:
    """One stored run; only its own folder is opened."""
    return spark.read.option("basePath", root).parquet(run_partition_path(root, run_date))


def iso_week_bounds(week: str) -> tuple[dt.date, dt.date] | None:
    """Monday and Sunday of an ISO week label 'YYYY-Www', or None if invalid."""
    try:
        year, wk = week.split("-W")
        monday = dt.date.fromisocalendar(int(year), int(wk), 1)
    except ValueError:
        return None
    return monday, monday + dt.timedelta(days=6)


def weekly_history_read(history: DataFrame, week: str) -> DataFrame:
    """Rows whose processing_date lies in the ISO week ``week``, labelled with it.

    The range filter on ``processing_date`` is a partition filter when the
    history is a partitioned table, so only that week's folders are read.
    """
    bounds = iso_week_bounds(week)
    if bounds is None:
        return history.where(F.lit(False)).withColumn("iso_week", F.lit(None).cast("string"))
    lo, hi = bounds
    sel = history.where(F.col("processing_date").between(F.lit(lo), F.lit(hi)))
    return sel.withColumn("iso_week", iso_week_label("processing_date"))


def snapshot_as_of(history: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every stored row of the latest run date on or before ``as_of``.

    The latest date is a one-row aggregate joined back by broadcast.
    """
    d = F.lit(as_date(as_of))
    latest = history.where(F.col("processing_date") <= d).agg(
        F.max("processing_date").alias("_d")
    )
    return history.join(F.broadcast(latest), history["processing_date"] == latest["_d"]).drop("_d")


def evolving_history(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read several Parquet datasets whose schemas gained columns over time."""
    frames = [spark.read.option("mergeSchema", "true").parquet(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def clustered_write(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
    lookup: Sequence[str] = (),
) -> None:
    """Write ``df`` range-partitioned and sorted on ``cluster_by``.

    Each output file then covers a narrow, barely overlapping range of the
    clustering key, so Parquet min/max statistics let lookups skip files.
    Columns in ``lookup`` get a bloom filter, so that an equality lookup on
    them skips files as well although every file spans their whole range.
    The number of files follows the number of rows.
    """
    n = max(1, -(-df.count() // rows_per_file))
    writer = df.repartitionByRange(n, *cluster_by).sortWithinPartitions(*cluster_by).write.mode("overwrite")
    for column in lookup:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)
