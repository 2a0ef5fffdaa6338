"""Structured Streaming jobs over the raw deliveries.

Every job reads a raw table as a file stream, runs to the end of the
available input (``trigger(availableNow=True)``) and returns its result read
back from what it wrote, as a batch DataFrame.

Exactly-once output comes from two mechanisms:

* routing jobs (ingest, late-row quarantine) use Spark's file sink, whose
  commit log makes every micro-batch visible exactly once across restarts;
* stateful jobs land each micro-batch's partial result with ``foreachBatch``
  into a folder named after the batch id, in overwrite mode, so a batch
  replayed after a stop replaces itself instead of adding rows. Their
  results are aggregations over the landed partials, so they do not depend
  on how the input was split into batches.

All time rules are computed from epoch days and seconds, independent of the
session time zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.functions import DEFAULT_RADIUS, cutoff_seconds, in_bounds
from nearfield.plans.jobs import STORED_SUMMARY, daily_pairs, daily_summary, first_daily_rows
from nearfield.sources.releases import ReleaseStore, filesystem
from nearfield.sources.tables import GEO_SCHEMA, LABEL_SCHEMA, LANDINGS_SCHEMA, table_path

# A row is ignored by the running counts when it lands this many days after
# 00:00 UTC of its load_date, or later.
ACCEPT_DAYS = 3
# Landing cutoff of a delivery day: 06:00 UTC on the following day.
CUTOFF_DAYS = 1
CUTOFF_HOUR = 6


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def check_schema(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Fail before streaming when the stored columns or types differ from ``expected``."""
    stored = spark.read.parquet(path).schema
    want = [(f.name, f.dataType) for f in expected.fields]
    have = [(f.name, f.dataType) for f in stored.fields]
    if want != have:
        raise ValueError(f"unexpected schema at {path}: {stored.simpleString()}")


def raw_stream(
    spark: SparkSession,
    root: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over one raw table (a file or a folder of files), after checking its schema.

    The path is given as a glob so the file source lists it like a folder
    of arriving files; ``max_files_per_trigger`` bounds each micro-batch.
    """
    path = table_path(root, table)
    check_schema(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _sink(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple = ()) -> None:
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.trigger(availableNow=True).start(path)
    q.awaitTermination()


def _land(df: DataFrame, root: str, batch_id: int, partition_by: tuple = ()) -> None:
    """Write one micro-batch's rows; a replay of the batch replaces them."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{root.rstrip('/')}/batch={batch_id}")


def _landed(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All landed batches of a folder, or those before one (empty when nothing landed yet)."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    try:
        found = spark.read.schema(full).parquet(root)
        return (found if before is None else found.where(F.col("batch") < before)).drop("batch")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream wrote to a folder; it may have had no row to write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _reason() -> F.Column:
    return (
        F.when(F.col("ID").isNull(), F.lit("null_id"))
        .when(F.col("latitud").isNull() | F.col("longitud").isNull(), F.lit("null_coordinate"))
        .when(~in_bounds("latitud", "longitud"), F.lit("out_of_bounds"))
    )


def stream_raw_ingest(
    spark: SparkSession, root: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate every raw location row; land accepted rows by day, quarantine the rest.

    Accepted rows go to ``staging`` partitioned by load_date, rejected rows
    with their reason to ``quarantine``. Returns every input row exactly
    once with its reason (NULL when accepted).
    """
    s = raw_stream(spark, root, "geo_records", GEO_SCHEMA, max_files_per_trigger).withColumn("reason", _reason())
    ck = _sub(out_root, "_checkpoints")
    _sink(s.where(F.col("reason").isNull()).drop("reason"), _sub(out_root, "staging"), _sub(ck, "staging"), ("load_date",))
    _sink(s.where(F.col("reason").isNotNull()), _sub(out_root, "quarantine"), _sub(ck, "quarantine"))
    cols = [f.name for f in GEO_SCHEMA.fields]
    accepted = _stored(spark, _sub(out_root, "staging"), GEO_SCHEMA).select(*cols).withColumn(
        "reason", F.lit(None).cast("string")
    )
    with_reason = T.StructType(GEO_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    rejected = _stored(spark, _sub(out_root, "quarantine"), with_reason).select(*cols, "reason")
    return accepted.unionByName(rejected)


def stream_late_row_quarantine(
    spark: SparkSession, root: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Route rows landing after 06:00 UTC of the next day to a late table, the rest to staging."""
    cut = cutoff_seconds("load_date", CUTOFF_DAYS, CUTOFF_HOUR)
    s = raw_stream(spark, root, "geo_records", GEO_SCHEMA, max_files_per_trigger).withColumn(
        "_late_s", F.unix_seconds("landed_at") - cut
    )
    ck = _sub(out_root, "_checkpoints")
    late = s.where(F.col("_late_s") >= 0).withColumn(
        "lateness_minutes", F.floor(F.col("_late_s") / 60).cast("bigint")
    ).drop("_late_s")
    _sink(late, _sub(out_root, "late"), _sub(ck, "late"))
    _sink(s.where(F.col("_late_s") < 0).drop("_late_s"), _sub(out_root, "on_time"), _sub(ck, "on_time"), ("load_date",))
    cols = [f.name for f in GEO_SCHEMA.fields]
    with_lateness = T.StructType(GEO_SCHEMA.fields + [T.StructField("lateness_minutes", T.LongType())])
    return _stored(spark, _sub(out_root, "late"), with_lateness).select(*cols, "lateness_minutes")


def _accepted_in_time(df: DataFrame) -> DataFrame:
    return df.where(F.unix_seconds("landed_at") < cutoff_seconds("load_date", ACCEPT_DAYS, 0))


_DAY_PARTIALS = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("null_id", T.LongType()),
        T.StructField("out_of_range", T.LongType()),
        T.StructField("max_landed_s", T.LongType()),
    ]
)
_PROGRESS = T.StructType([T.StructField("max_landed_s", T.LongType())])
_DAYS = T.StructType([T.StructField("load_date", T.DateType())])
_DAY_IDS = T.StructType([T.StructField("load_date", T.DateType()), T.StructField("ID", T.StringType())])


def stream_daily_quality_counts(
    spark: SparkSession, root: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per delivery day: rows, NULL IDs, out-of-range rows and distinct IDs, from a stream.

    Rows landing three or more days after their load_date are ignored. Each
    batch lands per-day partial counts and its distinct (day, ID) pairs;
    once the latest landing seen passes a day's acceptance window, that
    day's final counts are emitted to ``emitted`` (idempotently per batch).
    """
    from nearfield.functions import out_of_range

    parts, ids, emitted, progress = (
        _sub(out_root, n) for n in ("partials", "ids", "emitted", "progress")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # every row shows how far landings have progressed, accepted or not
        _land(batch.agg(F.max(F.unix_seconds("landed_at")).alias("max_landed_s")), progress, batch_id)
        ok = _accepted_in_time(batch)
        _land(
            ok.groupBy("load_date").agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(F.col("ID").isNull()).alias("null_id"),
                F.count_if(out_of_range("latitud", "longitud")).alias("out_of_range"),
                F.max(F.unix_seconds("landed_at")).alias("max_landed_s"),
            ),
            parts,
            batch_id,
        )
        _land(ok.where(F.col("ID").isNotNull()).select("load_date", "ID").distinct(), ids, batch_id)
        # the latest landing seen so far: one value
        seen = _landed(spark, progress, _PROGRESS).agg(F.max("max_landed_s")).first()[0]
        if seen is not None:
            closed = _day_totals(spark, parts, ids).where(
                F.lit(seen) >= cutoff_seconds("load_date", ACCEPT_DAYS, 0)
            )
            # each day once, in the first batch that closes it
            earlier = _landed(spark, emitted, _DAYS, before=batch_id)
            _land(closed.join(earlier, "load_date", "left_anti"), emitted, batch_id)

    _run(raw_stream(spark, root, "geo_records", GEO_SCHEMA, max_files_per_trigger), handle, _sub(out_root, "_checkpoint"))
    return _day_totals(spark, parts, ids)


def _day_totals(spark: SparkSession, parts: str, ids: str) -> DataFrame:
    p = _landed(spark, parts, _DAY_PARTIALS).groupBy("load_date").agg(
        F.sum("total_rows").cast("bigint").alias("total_rows"),
        F.sum("null_id").cast("bigint").alias("null_id"),
        F.sum("out_of_range").cast("bigint").alias("out_of_range"),
    )
    d = _landed(spark, ids, _DAY_IDS).groupBy("load_date").agg(
        F.count_distinct("ID").cast("bigint").alias("distinct_ids")
    )
    return p.join(d, "load_date", "left").select(
        "load_date",
        "total_rows",
        "null_id",
        "out_of_range",
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
    )


_CUSTOMER_DAY = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("comuna", T.StringType()),
        T.StructField("ID", T.StringType()),
    ]
)


def stream_commune_daily_customers(
    spark: SparkSession, root: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct located customers per commune and day, with a three-day lateness bound."""
    landed = _sub(out_root, "customers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = _accepted_in_time(batch).where(
            F.col("ID").isNotNull() & in_bounds("latitud", "longitud")
        )
        _land(ok.select("load_date", "comuna", "ID").distinct(), landed, batch_id)

    _run(raw_stream(spark, root, "geo_records", GEO_SCHEMA, max_files_per_trigger), handle, _sub(out_root, "_checkpoint"))
    return (
        _landed(spark, landed, _CUSTOMER_DAY)
        .groupBy("load_date", "comuna")
        .agg(F.count_distinct("ID").cast("bigint").alias("customers"))
    )


_SETS_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("events", T.ArrayType(T.IntegerType())),
        T.StructField("first_landed_at", T.TimestampType()),
    ]
)
COMPACT_EVERY = 16  # batches after which the changes are merged into one table


def stream_label_sets(
    spark: SparkSession, root: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each customer's event set from the label stream, upserted by ID.

    The per-customer set and first landing live in Spark's streaming state
    store (a stateful aggregation in update mode, saved in the checkpoint),
    so a restart resumes from the saved state. Each micro-batch stores only
    the customers whose state changed, with their full current set, and the
    latest row of a customer counts. Now and then the latest rows are written
    as a table of their own, which readers start from once it is complete. No
    batch touches what an earlier one stored, so a stop loses nobody.
    """
    sets = (
        raw_stream(spark, root, "label_records", LABEL_SCHEMA, max_files_per_trigger)
        .where(F.col("ID").isNotNull() & F.col("event").isNotNull())
        .groupBy("ID")
        .agg(F.collect_set("event").alias("_set"), F.min("landed_at").alias("first_landed_at"))
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        _land(changed.select("ID", F.array_sort("_set").alias("events"), "first_landed_at"), _sub(out_root, "changes"), batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            _land(_latest_sets(spark, out_root, batch_id), _sub(out_root, "compacted"), batch_id)

    q = (
        sets.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", _sub(out_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return _latest_sets(spark, out_root)


def _latest_sets(spark: SparkSession, out_root: str, upto: int | None = None) -> DataFrame:
    """Each customer's latest row, as of a batch or now."""
    jvm, _, fs = filesystem(spark, out_root)
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(_sub(out_root, "compacted/batch=*/_SUCCESS"))) or []
    batches = [int(f.getPath().getParent().getName().split("=", 1)[1]) for f in done]
    base = max((b for b in batches if upto is None or b < upto), default=-1)
    dated = T.StructType(_SETS_SCHEMA.fields + [T.StructField("batch", T.LongType())])
    changes = _stored(spark, _sub(out_root, "changes"), dated).where(F.col("batch") > base)
    if upto is not None:
        changes = changes.where(F.col("batch") <= upto)
    if base >= 0:
        changes = changes.unionByName(_stored(spark, _sub(out_root, "compacted"), dated).where(F.col("batch") == base))
    latest = changes.groupBy("ID").agg(F.max_by(F.struct("events", "first_landed_at"), "batch").alias("_l"))
    return latest.select("ID", "_l.events", "_l.first_landed_at")


_FEED_COLUMNS = ("ID", "comuna", "latitud", "longitud", "event", "load_date", "landed_at")


def stream_proximity_summary(
    spark: SparkSession, root: str, out_root: str, radius: float = DEFAULT_RADIUS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the per-day neighbour summary up to date from the location and label streams of both feeds.

    A batch stores what can still matter of its rows: each customer's first
    valid record of a day, and each label once. Both are the same however rows
    are split into batches, and whichever stream is ahead. Then the days that the
    batch touches are paired and summarised anew from all that is stored of
    them, and replaced in one release. A batch that is repeated after a stop
    replaces its own rows.
    """
    store = ReleaseStore(spark, _sub(out_root, "published"))
    locations, labels = _sub(out_root, "locations"), _sub(out_root, "labels")

    def feed(table: str, schema: T.StructType) -> DataFrame:
        rows = raw_stream(spark, root, table, schema, max_files_per_trigger)
        columns = [F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in _FEED_COLUMNS]
        return rows.select(F.lit("event" in rows.columns).alias("label"), *columns)

    geo_schema, label_schema = (T.StructType([f for f in s if f.name != "file_id"]) for s in (GEO_SCHEMA, LABEL_SCHEMA))
    stream = feed("geo_records", GEO_SCHEMA)
    for table, schema in (("metro_geo_records", geo_schema), ("label_records", LABEL_SCHEMA), ("metro_label_records", label_schema)):
        stream = stream.unionByName(feed(table, schema))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first = first_daily_rows(batch.where(~F.col("label")))
        _land(first, locations, batch_id, ("load_date",))
        named = batch.where(F.col("label") & F.col("ID").isNotNull() & F.col("event").isNotNull())
        _land(named.select("ID", F.col("event").cast("int").alias("event"), "load_date").distinct(), labels, batch_id, ("load_date",))
        days = sorted(r[0] for r in batch.select("load_date").distinct().collect() if r[0])  # a few days at a time
        batch.unpersist()
        if not days:
            return
        touched = F.col("load_date").isin(days)
        pairs = daily_pairs(
            _landed(spark, locations, geo_schema).where(touched), _landed(spark, labels, label_schema).where(touched), radius
        )
        run = store.write({"summary": (daily_summary(pairs), "processing_date")})
        store.release([("summary", day, run) for day in days], {"batch": batch_id})

    _run(stream, handle, _sub(out_root, "_checkpoint"))
    return store.read("summary", STORED_SUMMARY)


_ARRIVALS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("first_landed_at", T.TimestampType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("last_landed_at", T.TimestampType()),
    ]
)


_ALERTS = T.StructType(_ARRIVALS.fields[:2])


def _arrival_status(df: DataFrame) -> DataFrame:
    on_time = F.unix_seconds("first_landed_at") < cutoff_seconds("load_date", CUTOFF_DAYS, CUTOFF_HOUR)
    return df.withColumn("status", F.when(on_time, F.lit("on_time")).otherwise(F.lit("late")))


def stream_file_arrivals(
    spark: SparkSession, root: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per source and delivery day: first landing, file count and on-time status.

    After each batch, days of a source since its first load_date whose cutoff
    has passed (by the latest landing seen of any source) with no file get an
    alert row in ``alerts``, once. A source that stops delivering is thus
    reported for every day that it misses.
    """
    landed = _sub(out_root, "arrivals")
    alerts = _sub(out_root, "alerts")

    def totals() -> DataFrame:
        return (
            _landed(spark, landed, _ARRIVALS)
            .groupBy("source", "load_date")
            .agg(
                F.min("first_landed_at").alias("first_landed_at"),
                F.sum("file_count").cast("bigint").alias("file_count"),
            )
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _land(
            batch.groupBy("source", "load_date").agg(
                F.min("landed_at").alias("first_landed_at"),
                F.count(F.lit(1)).alias("file_count"),
                F.max("landed_at").alias("last_landed_at"),
            ),
            landed,
            batch_id,
        )
        t = totals()
        span = t.groupBy("source").agg(F.min("load_date").alias("lo"))
        # the latest landing seen so far: one value
        seen = _landed(spark, landed, _ARRIVALS).agg(
            F.max(F.unix_seconds("last_landed_at"))
        ).first()[0]
        today = F.date_from_unix_date(F.lit((seen or 0) // 86400).cast("int"))
        cal = span.select("source", F.explode(F.sequence("lo", F.greatest("lo", today))).alias("load_date"))
        missing = cal.join(t, ["source", "load_date"], "left_anti").where(
            F.lit(seen if seen is not None else -1)
            >= cutoff_seconds("load_date", CUTOFF_DAYS, CUTOFF_HOUR)
        )
        earlier = _landed(spark, alerts, _ALERTS, before=batch_id)
        new = missing.join(earlier, ["source", "load_date"], "left_anti")
        _land(new.select("source", "load_date", F.lit("missing").alias("alert")), alerts, batch_id)

    _run(raw_stream(spark, root, "landings", LANDINGS_SCHEMA, max_files_per_trigger), handle, _sub(out_root, "_checkpoint"))
    return _arrival_status(totals())
