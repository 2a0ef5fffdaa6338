"""Batch jobs: the daily proximity run, backfills, staging, upserts and gates.

Each job writes its outputs under an output root given by the caller and
returns what it published, read back from storage. Intermediate results
that feed a second output are written first and read back, which cuts the
lineage at a durable table instead of holding it in executor memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from nearfield.functions import (
    DEFAULT_RADIUS,
    cell_index,
    in_bounds,
    monday_on_or_before,
    round_half_up,
    z_order,
)
from nearfield.operators.cleaning import clean_geo, dedup_first, drop_null_keys, label_sets, profile_and_clean_geo
from nearfield.operators.features import (
    PAIR_COLUMNS,
    labelled_points,
    neighbor_summary,
    pair_features,
    radius_pairs,
    stamp_run,
)
from nearfield.operators.profiling import label_profile
from nearfield.operators.quality import quality_checks
from nearfield.operators.regions import proximity_summary
from nearfield.operators.spatial import durable
from nearfield.sources.history import (
    ROWS_PER_FILE,
    as_date,
    clustered_write,
    read_history,
    read_run,
    run_partition_path,
    write_run,
    write_runs,
)
from nearfield.sources.releases import filesystem as _fs
from nearfield.sources.tables import GEO_KEY_TYPES, LABEL_KEY_TYPES

SUMMARY_COLUMNS = (
    "customer_id",
    "comuna",
    "event_type",
    "nearby_count",
    "avg_distance_m",
    "min_distance_m",
    "processing_date",
    "week_start",
)


NEARBY_POSITION = ("nearby_east_m", "nearby_north_m")
LOOKUP_IDS = 10  # IDs in one condition; Spark pushes down equality tests for so many by default
SHORT_LIST = 100  # a longer list is joined as a table, as conditions would outgrow the plan


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def proximity_job(
    geo: DataFrame,
    labels: DataFrame,
    run_date: str,
    out_root: str,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """The daily job: profile, clean, label, pair, and publish pairs and summary.

    Writes under ``out_root``: ``profile_geo`` and ``profile_labels`` (one
    row each), ``pairs`` and ``summary``, all partitioned by week_start and
    processing_date. A rerun replaces only ``run_date``'s partitions. The
    summary is computed from the stored pairs and returned as stored.
    """
    spark = geo.sparkSession
    # the location profile and the clean locations share one pass over the raw rows
    profile, clean = profile_and_clean_geo(geo)
    write_run(stamp_run(profile, run_date), _sub(out_root, "profile_geo"), run_date)
    write_run(stamp_run(label_profile(labels), run_date), _sub(out_root, "profile_labels"), run_date)

    points = labelled_points(clean, label_sets(labels))
    pairs = radius_pairs(points, radius)
    write_run(pair_features(pairs, run_date), _sub(out_root, "pairs"), run_date)

    stored_pairs = read_run(spark, _sub(out_root, "pairs"), run_date)
    summary = neighbor_summary(stored_pairs, run_date).select(*SUMMARY_COLUMNS)
    write_run(summary, _sub(out_root, "summary"), run_date)
    return read_run(spark, _sub(out_root, "summary"), run_date).select(*SUMMARY_COLUMNS)


def clustered_pair_store(
    geo: DataFrame,
    labels: DataFrame,
    run_date: str,
    out_root: str,
    radius: float = DEFAULT_RADIUS,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write a run's pair table clustered by the lower customer's grid cell.

    Rows are range-partitioned and sorted along a Z-order curve over the cells,
    so each file spans a small area and its statistics on both coordinates let a
    lookup by area skip most files. Lookups by customer use bloom filters.
    """
    spark = geo.sparkSession
    points = labelled_points(clean_geo(geo), label_sets(labels))
    pairs = radius_pairs(points, radius).select(*PAIR_COLUMNS, *NEARBY_POSITION)
    cell = z_order(cell_index("east_m", radius), cell_index("north_m", radius))
    clustered_write(
        durable(pairs.withColumn("cell", cell)),
        run_partition_path(_sub(out_root, "clustered_pairs"), run_date),
        ["cell", "customer_id"],
        rows_per_file,
        lookup=["customer_id", "nearby_customer_id"],
    )
    return read_run(spark, _sub(out_root, "clustered_pairs"), run_date).select(
        *PAIR_COLUMNS, "processing_date", "week_start", *NEARBY_POSITION
    )


def area_pairs(pairs: DataFrame, min_east: float, max_east: float, min_north: float, max_north: float) -> DataFrame:
    """Pairs of a clustered pair table with at least one customer in a rectangle, edges included.

    The other customer is no farther away than the pair's distance. So the
    lower one lies within the greatest stored distance of the rectangle, a
    condition that skips files on both axes.
    """
    reach = (pairs.agg(F.max("distance_m")).first()[0] or 0.0) * (1 + 1e-9) + 1e-6  # distances are rounded

    def within(east: str, north: str, margin: float = 0.0) -> Column:
        return F.col(east).between(min_east - margin, max_east + margin) & F.col(north).between(min_north - margin, max_north + margin)

    near = pairs.where(F.lit(min_east <= max_east and min_north <= max_north)).where(within("east_m", "north_m", reach))
    found = near.where(within("east_m", "north_m") | within(*NEARBY_POSITION))
    return found.select("customer_id", "nearby_customer_id", "east_m", "north_m", *NEARBY_POSITION, "distance_m")


def customer_pairs(pairs: DataFrame, customer_ids: Sequence[str]) -> DataFrame:
    """Neighbours of the given customers in a stored pair table, whichever side of a pair they are on.

    One row per listed customer and neighbour. The table is read once for each
    side, so that either condition reaches the files' bloom filters. A list of
    more than ``SHORT_LIST`` customers touches most files anyway and is joined.
    """
    wanted = sorted({c for c in customer_ids if c is not None})
    table = pairs.sparkSession.createDataFrame([(c,) for c in wanted], "_wanted string") if len(wanted) > SHORT_LIST else None

    def found(own: str) -> DataFrame:
        if table is not None:
            return pairs.join(table, F.col(own) == F.col("_wanted"), "left_semi")
        # More IDs in one condition would be pushed down as a range, which hashed IDs always span.
        listed = [F.col(own).isin(wanted[i : i + LOOKUP_IDS]) for i in range(0, len(wanted), LOOKUP_IDS)]
        return pairs.where(reduce(or_, listed, F.lit(False)))

    def side(own: str, other: str, events: str) -> DataFrame:
        return found(own).select(
            F.col(own).alias("customer_id"),
            F.col(other).alias("neighbour_id"),
            F.col(events).alias("neighbour_events"),
            "distance_m",
        )

    return side("customer_id", "nearby_customer_id", "nearby_events").unionByName(
        side("nearby_customer_id", "customer_id", "customer_events")
    )


def first_daily_rows(geo: DataFrame) -> DataFrame:
    """The raw row that places each customer on each delivery day.

    Of the day's valid rows that is the earliest landed, then the one of the
    lowest comuna, latitud and longitud. The first of several such rows is the
    first of all they came from, so this can be done in steps.
    """
    valid = geo.where(in_bounds("latitud", "longitud") & F.col("ID").isNotNull())
    key = F.struct("landed_at", F.col("comuna").isNull().alias("none"), "comuna", "latitud", "longitud")
    first = valid.groupBy("load_date", "ID").agg(F.min(key).alias("w"))
    return first.select("load_date", "ID", "w.comuna", "w.latitud", "w.longitud", "w.landed_at")


def _daily_first_record(geo: DataFrame) -> DataFrame:
    """One clean location per (load_date, ID)."""
    return first_daily_rows(geo).select("load_date", "ID", "comuna", F.col("latitud").alias("east"), F.col("longitud").alias("north"))


def _daily_label_sets(labels: DataFrame) -> DataFrame:
    """Sorted distinct events per (load_date, ID)."""
    named = labels.where(F.col("ID").isNotNull() & F.col("event").isNotNull())
    return named.groupBy("load_date", "ID").agg(F.array_sort(F.collect_set("event")).alias("events"))


def daily_pairs(geo: DataFrame, labels: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Pairs within ``radius`` per delivery day, each day from its own rows only."""
    return staged_pairs(_daily_first_record(geo), _daily_label_sets(labels), radius)


def staged_pairs(clean: DataFrame, sets: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Pairs within ``radius`` per delivery day, from each day's clean locations and label sets."""
    points = clean.join(sets, ["load_date", "ID"])
    from nearfield.operators.spatial import radius_join

    p = radius_join(points, radius=radius, carry=("comuna", "events"), by=["load_date"])
    return p.select(
        F.col("load_date").alias("processing_date"),
        F.col("id_a").alias("customer_id"),
        F.col("x_a").alias("east_m"),
        F.col("y_a").alias("north_m"),
        F.col("comuna_a").alias("comuna"),
        F.col("events_a").alias("customer_events"),
        F.col("id_b").alias("nearby_customer_id"),
        F.col("events_b").alias("nearby_events"),
        F.col("distance").alias("distance_m"),
    ).withColumn("week_start", monday_on_or_before("processing_date"))


def pair_persistence(
    geo: DataFrame, labels: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Per pair of labelled customers, the delivery days on which they were close.

    Each day's position of a customer is that day's first valid record (as
    in the daily staging); a customer is labelled when it has any label.
    Pairs are found per day by the grid join with the day as an extra key,
    then counted per pair: days within ``radius``, first and last such day,
    and the least distance seen.
    """
    from nearfield.operators.spatial import radius_join

    points = _daily_first_record(geo).join(label_sets(labels).select("ID"), "ID")
    p = radius_join(points, radius=radius, by=["load_date"])
    return p.groupBy(F.col("id_a").alias("customer_id"), F.col("id_b").alias("nearby_customer_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days_close"),
        F.min("load_date").alias("first_day"),
        F.max("load_date").alias("last_day"),
        F.min("distance").alias("min_distance_m"),
    )


def daily_summary(pairs: DataFrame, with_max: bool = False) -> DataFrame:
    """Per run date, lower-ID customer and own event type: count, mean, min (and max)."""
    per = pairs.groupBy("processing_date", "customer_id").agg(
        F.any_value("comuna").alias("comuna"),
        F.any_value("customer_events").alias("events"),
        F.count(F.lit(1)).alias("nearby_count"),
        F.avg("distance_m").alias("avg_d"),
        F.min("distance_m").alias("min_d"),
        F.max("distance_m").alias("max_d"),
    )
    cols = [
        "customer_id",
        "comuna",
        F.explode("events").alias("event_type"),
        F.col("nearby_count").cast("bigint").alias("nearby_count"),
        round_half_up("avg_d", 2).alias("avg_distance_m"),
        round_half_up("min_d", 2).alias("min_distance_m"),
    ]
    if with_max:
        cols.append(round_half_up("max_d", 2).alias("max_distance_m"))
    cols += ["processing_date", monday_on_or_before("processing_date").alias("week_start")]
    return per.select(*cols)


def _days(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    lo, hi = as_date(start), as_date(end)
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def backfill_job(
    geo: DataFrame,
    labels: DataFrame,
    start: str,
    end: str,
    out_root: str,
    radius: float = DEFAULT_RADIUS,
    batch_days: int = 31,
) -> DataFrame:
    """Recompute pairs and summaries for every day in [start, end].

    The day is part of every key (deduplication, labels, grid cells), so the
    ``batch_days`` days of a batch run in one distributed plan. Finished
    batches are recorded, and so are the pairs of one that stopped while it was
    publishing: after a stop, the next call for the same range does only what is
    left. A call after a complete one recomputes the whole range.
    """
    spark = geo.sparkSession
    lo, hi = as_date(start), as_date(end)
    record, finished = _backfill_record(spark, _sub(out_root, f"_progress/{lo}_{hi}_{batch_days}"))
    for day in _days(start, end)[::batch_days]:
        if day not in finished:
            last = min(hi, day + dt.timedelta(days=batch_days - 1))
            _backfill_days(geo, labels, day, last, out_root, radius, f"{record}/pairs-from={day}")
            _mark(spark, f"{record}/from={day}")
    _mark(spark, f"{record}/complete")
    out = spark.read.schema(STORED_SUMMARY).parquet(_sub(out_root, "summary")).where(
        F.col("processing_date").between(F.lit(lo), F.lit(hi))
    )
    return out.select(*SUMMARY_COLUMNS)


def _backfill_record(spark, root: str) -> tuple[str, set[dt.date]]:
    """Folder of the attempt to go on with, and the first days of its finished batches."""
    jvm, _, fs = _fs(spark, root)
    marks: dict[int, set[str]] = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/attempt=*/*")) or []:
        path = status.getPath()
        marks.setdefault(int(path.getParent().getName().split("=", 1)[1]), set()).add(path.getName())
    last = max(marks, default=0)
    if not last or "complete" in marks[last]:
        return f"{root}/attempt={last + 1}", set()
    return f"{root}/attempt={last}", {dt.date.fromisoformat(m.split("=", 1)[1]) for m in marks[last] if m.startswith("from=")}


def _mark(spark, path: str) -> None:
    """Create an empty file."""
    _, p, fs = _fs(spark, path)
    fs.create(p).close()


def _backfill_days(geo: DataFrame, labels: DataFrame, lo: dt.date, hi: dt.date, out_root: str, radius: float, staging: str) -> None:
    """Replace the stored pairs and summaries of every day in [lo, hi], from pairs found first and kept in ``staging``.

    The pair table is written first with a dynamic partition overwrite,
    replacing only days that have pairs; days without pairs have their
    partitions replaced by empty ones, so stale rows never survive.
    """
    spark = geo.sparkSession
    pairs_root = _sub(out_root, "pairs")
    summary_root = _sub(out_root, "summary")
    _, complete, fs = _fs(spark, f"{staging}/_complete")
    found_now = not fs.exists(complete)
    if found_now:
        in_range = F.col("load_date").between(F.lit(lo), F.lit(hi))
        write_runs(daily_pairs(geo.where(in_range), labels.where(in_range), radius), staging)
        _mark(spark, f"{staging}/_complete")
    staged = spark.read.schema(_STAGED_PAIR_SCHEMA).parquet(staging)
    # at most one row per day of the range: a bounded collect
    days_with_pairs = {r[0] for r in staged.select("processing_date").distinct().collect()}
    # an empty dynamic overwrite still creates the table folder, and changes nothing else
    write_runs(staged.select(*PAIR_COLUMNS, "week_start", "processing_date"), pairs_root)
    write_runs(daily_summary(staged), summary_root)
    for root, empty in ((pairs_root, _empty_pairs(spark)), (summary_root, _empty_summary(spark))):
        _empty_days(root, set(_days(lo, hi)) - days_with_pairs, empty)
    if found_now:
        _remove_own(spark, staging)


def _empty_days(root: str, days: set[dt.date], empty: DataFrame) -> None:
    """Replace the rows that earlier runs stored for these days by none."""
    spark = empty.sparkSession
    stored = days & _stored_run_dates(spark, root)
    if stored:  # one small job: which of these folders still hold rows
        holding = read_history(spark, root).where(F.col("processing_date").isin(sorted(stored))).select("processing_date").distinct()
        for row in holding.collect():
            write_run(empty, root, row[0])


def store_daily_pairs(pairs: DataFrame, root: str) -> DataFrame:
    """Store pairs by week and day and return them as stored; a stored day that has none any more is emptied."""
    spark = pairs.sparkSession
    pairs = durable(pairs)
    write_runs(pairs, root)
    now = {r[0] for r in pairs.select("processing_date").distinct().collect()}  # one row for each day
    _empty_days(root, _stored_run_dates(spark, root) - now, _empty_pairs(spark))
    return spark.read.schema(pairs.schema).parquet(root)


def _stored_run_dates(spark, root: str) -> set[dt.date]:
    """Run dates that have a partition folder under ``root`` (a listing, no data read)."""
    jvm, _, fs = _fs(spark, root)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/week_start=*/processing_date=*")
    found = fs.globStatus(pattern) or []
    out = set()
    for st in found:
        name = st.getPath().getName()
        try:
            out.add(dt.date.fromisoformat(name.split("=", 1)[1]))
        except ValueError:
            continue
    return out


def _remove_own(spark, path: str) -> None:
    """Delete a staging folder this job created in the same run."""
    _, p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("east_m", T.DoubleType()),
        T.StructField("north_m", T.DoubleType()),
        T.StructField("comuna", T.StringType()),
        T.StructField("customer_events", T.ArrayType(T.IntegerType())),
        T.StructField("nearby_customer_id", T.StringType()),
        T.StructField("nearby_events", T.ArrayType(T.IntegerType())),
        T.StructField("distance_m", T.DoubleType()),
    ]
)
_STAGED_PAIR_SCHEMA = T.StructType(
    _PAIR_SCHEMA.fields
    + [T.StructField("week_start", T.DateType()), T.StructField("processing_date", T.DateType())]
)
_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("comuna", T.StringType()),
        T.StructField("event_type", T.IntegerType()),
        T.StructField("nearby_count", T.LongType()),
        T.StructField("avg_distance_m", T.DoubleType()),
        T.StructField("min_distance_m", T.DoubleType()),
    ]
)


STORED_SUMMARY = T.StructType(
    _SUMMARY_SCHEMA.fields
    + [T.StructField("week_start", T.DateType()), T.StructField("processing_date", T.DateType())]
)


def _empty_pairs(spark) -> DataFrame:
    return spark.createDataFrame([], _PAIR_SCHEMA)


def _empty_summary(spark) -> DataFrame:
    return spark.createDataFrame([], _SUMMARY_SCHEMA)


def weekly_updates(
    geo: DataFrame, labels: DataFrame, run_date: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """One day's summary rows from that day's raw partitions, with max distance."""
    d = as_date(run_date)
    day = F.col("load_date") == F.lit(d)
    return daily_summary(daily_pairs(geo.where(day), labels.where(day), radius), with_max=True)


UPSERT_KEYS = ("customer_id", "event_type", "processing_date")


def upsert(current: DataFrame, updates: DataFrame, keys=UPSERT_KEYS) -> DataFrame:
    """Rows of ``current`` whose key matches no update, plus every update row.

    Stored repeats of untouched keys stay as they are; all stored rows of a
    touched key are replaced. Applying the same updates twice equals once.
    """
    cols = current.columns
    untouched = current.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return untouched.select(*cols).unionByName(updates.select(*cols))


def _week_versions(spark, root: str) -> dict[dt.date, str]:
    """Latest complete version of every stored week; one without its success marker is no version."""
    jvm, _, fs = _fs(spark, root)
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/week=*/version=*/_SUCCESS")) or []
    latest: dict[dt.date, tuple[int, str]] = {}
    for status in done:
        folder = status.getPath().getParent()
        version = int(folder.getName().split("=", 1)[1])
        monday = dt.date.fromisoformat(folder.getParent().getName().split("=", 1)[1])
        latest[monday] = max(latest.get(monday, (0, "")), (version, folder.toString()))
    return {monday: path for monday, (_, path) in latest.items()}


def weekly_upsert_job(
    history: DataFrame,
    geo: DataFrame,
    labels: DataFrame,
    run_date: str,
    out_root: str,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Merge one run into the stored weekly history and publish the week.

    The run is merged into the week as earlier runs published it, or into the
    week's rows of ``history`` if there is none yet. The result is written as
    a new version, which readers take once it is complete. A run that stops
    at any point thus leaves the week as it was. Returns the whole history:
    the published weeks, and the rows of ``history`` from all other weeks.
    """
    spark = history.sparkSession
    root = _sub(out_root, "weekly")
    d = as_date(run_date)
    monday = d - dt.timedelta(days=d.weekday())
    updates = durable(weekly_updates(geo, labels, run_date, radius))

    def in_weeks(mondays: list[dt.date]) -> Column:
        week = F.date_sub("processing_date", F.weekday("processing_date"))
        return F.coalesce(week.isin(mondays), F.lit(False)) if mondays else F.lit(False)

    stored = _week_versions(spark, root)
    if monday in stored:
        current = spark.read.schema(history.schema).parquet(stored[monday])
        version = int(stored[monday].rsplit("=", 1)[1]) + 1
    else:
        current, version = history.where(in_weeks([monday])), 1
    upsert(current, updates).write.mode("overwrite").parquet(f"{root}/week={monday.isoformat()}/version={version}")

    stored = _week_versions(spark, root)
    out = history.where(~in_weeks(sorted(stored)))
    for path in stored.values():
        out = out.unionByName(spark.read.schema(history.schema).parquet(path))
    return out


def _new_version(spark, root: str, last_table: str) -> str:
    """Folder after the last complete version; one without its last table's success marker doesn't count."""
    jvm, _, fs = _fs(spark, root)
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(_sub(root, f"version=*/{last_table}/_SUCCESS"))) or []
    last = max((int(f.getPath().getParent().getParent().getName().split("=", 1)[1]) for f in done), default=0)
    return _sub(root, f"version={last + 1}")


def new_source_job(source: DataFrame, key: str, order: Sequence[str], time: str, out_root: str) -> DataFrame:
    """Take in any keyed table: profile it, keep one record for each key, and stage these by day.

    The record that comes first by ``order`` is kept whole; NULLs come last in
    it. Rows without a key are dropped. The profile has a row for each column:
    rows of the table, rows beyond one for each key, and the column's NULLs.
    Both tables are written as a new version; ``load_date`` is the day of
    ``time``, NULL without one.
    """
    spark, version = source.sparkSession, _new_version(source.sparkSession, out_root, "staged")
    rows = F.count(F.lit(1))
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in source.columns]
    total, surplus = source.groupBy(key).agg(rows.alias("_n")).agg(F.sum("_n"), F.sum(F.col("_n") - 1)).first()
    counts = source.agg(*nulls).unpivot([], source.columns, "column_name", "null_count")
    profile = counts.withColumns({"table_rows": F.lit(total or 0), "surplus_rows": F.lit(surplus or 0)})
    profile.write.mode("overwrite").parquet(_sub(version, "profile"))

    kept = dedup_first(drop_null_keys(source, [key]), [key], order).withColumn("load_date", F.to_date(time))
    path = _sub(version, "staged")
    kept.hint("rebalance", "load_date").write.mode("overwrite").partitionBy("load_date").parquet(path)
    return spark.read.schema(kept.schema).parquet(path).select(*kept.columns)


def history_repair_job(history: DataFrame, out_root: str) -> DataFrame:
    """Store the summary history with one copy of each row and every run in its own week.

    Where a date was run twice with different results, nothing tells which run
    is right. Such rows go to a review table instead of the repaired history.
    Both are written as a new version that counts once it is complete, and
    earlier versions stay readable. Returns the rows of both tables, with
    ``conflict`` true for those under review.
    """
    spark = history.sparkSession
    rows = history.withColumn("week_start", monday_on_or_before("processing_date")).distinct()
    same_key = Window.partitionBy(*UPSERT_KEYS)
    rows = durable(rows.withColumn("conflict", F.count(F.lit(1)).over(same_key) > 1))

    version = _new_version(spark, out_root, "repaired")
    stored = []
    # The repaired history comes last: its success marker completes the version.
    for name, conflict in (("review", True), ("repaired", False)):
        part = rows.where(F.col("conflict") == conflict).drop("conflict").hint("rebalance", "processing_date")
        part.write.mode("overwrite").partitionBy("week_start", "processing_date").parquet(_sub(version, name))
        table = spark.read.schema(history.schema).parquet(_sub(version, name))
        stored.append(table.select(*history.columns, F.lit(conflict).alias("conflict")))
    return stored[0].unionByName(stored[1])


def quality_gate_job(
    geo: DataFrame,
    labels: DataFrame,
    run_date: str,
    out_root: str,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Check both inputs, store the checks, and publish only when none breaches.

    The check table is a handful of rows, so reading its breach flag on the
    driver is bounded. Returns the stored checks of the run.
    """
    spark = geo.sparkSession
    checks = quality_checks(geo, "geo_records", GEO_KEY_TYPES).unionByName(
        quality_checks(labels, "label_records", LABEL_KEY_TYPES)
    )
    checks_root = _sub(out_root, "checks")
    write_run(stamp_run(checks, run_date), checks_root, run_date)
    stored = read_run(spark, checks_root, run_date)
    breached = stored.where(F.col("breached")).limit(1).count() > 0
    if not breached:
        proximity_job(geo, labels, run_date, out_root, radius)
    return stored.select("table_name", "check_name", "observed", "limit_value", "breached")


def daily_staging_job(
    geo: DataFrame,
    labels: DataFrame,
    as_of: str,
    out_root: str,
    keep_days: int = 30,
) -> DataFrame:
    """Stage the last ``keep_days`` delivery days, each cleaned on its own rows.

    Staged locations and per-day label sets are stored by load_date. Staging
    a day again replaces only that day, also when it has no valid rows any
    more. Stored days that are older than the window are emptied.
    """
    spark = geo.sparkSession
    hi = as_date(as_of)
    lo = hi - dt.timedelta(days=keep_days - 1)
    window = F.col("load_date").between(F.lit(lo), F.lit(hi))
    staged = _daily_first_record(geo.where(window))
    sets = _daily_label_sets(labels.where(window))
    for name, df in (("staged_geo", staged), ("staged_labels", sets)):
        _replace_days(durable(df), _sub(out_root, name), hi)
    out = spark.read.schema(staged.schema).parquet(_sub(out_root, "staged_geo")).where(window)
    return out.select("load_date", "ID", "comuna", "east", "north")


def _replace_days(df: DataFrame, path: str, last: dt.date) -> None:
    """Store ``df`` by load_date and empty every other stored day up to ``last``."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("load_date").parquet(path)
    jvm, _, fs = _fs(spark, path)
    folders = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/load_date=*")) or []
    stored = {dt.date.fromisoformat(f.getPath().getName().split("=", 1)[1]) for f in folders}
    staged = {r[0] for r in df.select("load_date").distinct().collect()}  # one row for each day of the window
    for day in sorted(d for d in stored - staged if d <= last):
        df.drop("load_date").limit(0).write.mode("overwrite").parquet(f"{path}/load_date={day.isoformat()}")


def curated_summary_job(history: DataFrame, since: str, out_root: str) -> DataFrame:
    """Publish the BI summary by commune and event type, partitioned by both.

    A folder name can't tell an empty commune from a NULL one, so the files
    hold the commune as well.
    """
    spark = history.sparkSession
    cur = proximity_summary(history, since)
    path = _sub(out_root, "curated")
    cur.withColumn("stored_comuna", F.col("comuna")).write.mode("overwrite").partitionBy("comuna", "event_type").parquet(path)
    # explicit types: an all-digit commune must not be read back as a number
    stored = spark.read.schema(
        "customer_count bigint, proximity_events bigint, stored_comuna string, comuna string, event_type int"
    ).parquet(path).withColumn("comuna", F.col("stored_comuna"))
    return stored.select("comuna", "event_type", "customer_count", "proximity_events").orderBy(
        F.col("proximity_events").desc(),
        F.col("comuna").asc_nulls_last(),
        F.col("event_type").asc(),
    )
