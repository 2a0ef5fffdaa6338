"""Quality audits: stored-summary checks, input gates, arrivals and manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.functions import cutoff_seconds

# Limits of the publishing gate: NULL share of a key field, share of rows with
# any NULL key field, share of surplus rows per ID, and schema mismatches.
NULL_RATE_LIMIT = 0.05
ANY_NULL_KEY_LIMIT = 0.05
DUPLICATE_RATE_LIMIT = 0.01
SCHEMA_MISMATCH_LIMIT = 0.0


def summary_null_audit(summary: DataFrame) -> DataFrame:
    """NULL counts of the summary's customer, commune and event type."""
    return summary.agg(
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customer_id"),
        F.count_if(F.col("comuna").isNull()).cast("bigint").alias("null_comuna"),
        F.count_if(F.col("event_type").isNull()).cast("bigint").alias("null_event_type"),
    )


def summary_duplicate_audit(
    summary: DataFrame, k: int = 20, keys: tuple[str, ...] = ("customer_id", "event_type")
) -> DataFrame:
    """The ``k`` most repeated keys seen more than once, ties by the keys ascending.

    With the default keys every run date counts, so a customer present on
    several runs looks repeated; add ``processing_date`` to the keys to
    audit duplicates within runs.
    """
    return (
        summary.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .orderBy(F.col("occurrences").desc(), *[F.col(c).asc() for c in keys])
        .limit(k)
    )


def quality_checks(
    df: DataFrame,
    table_name: str,
    expected: dict[str, T.DataType],
    key: str = "ID",
) -> DataFrame:
    """One row per check: observed value, limit and whether it is breached.

    NULL rates per key field, share of rows with any NULL key field, surplus
    rows per ``key`` (NULL as one value) and a schema check, all from a
    single aggregate. Rates are 0 on an empty table; NaN is not NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    fields = [c for c in expected if c in present]
    mismatch = 1.0 if any(present.get(c) != t for c, t in expected.items()) else 0.0

    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in fields]
    any_null = None
    for c in fields:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    aggs.append(F.count_if(any_null if any_null is not None else F.lit(False)).alias("_any"))
    if key in present:
        aggs.append(
            F.coalesce(
                F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int")), F.lit(0)
            ).alias("_ids")
        )
    else:
        aggs.append(F.lit(0).alias("_ids"))
    wide = df.agg(*aggs)

    def rate(num) -> F.Column:
        return F.when(F.col("_n") > 0, num.cast("double") / F.col("_n")).otherwise(F.lit(0.0))

    checks = [
        (f"null_rate_{c}", rate(F.col(f"_null_{c}")), NULL_RATE_LIMIT) for c in expected if c in present
    ]
    checks.append(("any_null_key_rate", rate(F.col("_any")), ANY_NULL_KEY_LIMIT))
    dup = rate(F.col("_n") - F.col("_ids")) if key in present else F.lit(0.0)
    checks.append(("duplicate_rate", dup, DUPLICATE_RATE_LIMIT))
    checks.append(("schema_mismatch", F.lit(mismatch), SCHEMA_MISMATCH_LIMIT))
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                obs.cast("double").alias("observed"),
                F.lit(float(limit)).alias("limit_value"),
            )
            for name, obs, limit in checks
        ]
    )
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(rows)).withColumn(
        "breached", F.col("observed") > F.col("limit_value")
    )


def late_arrival_check(landings: DataFrame, cutoff_hour: int = 6) -> DataFrame:
    """Per source and calendar day, first landing, file count and on-time status.

    The calendar spans the least to the greatest load_date for every source
    present; days without a file are 'missing'.
    """
    per_day = landings.groupBy("source", "load_date").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
    )
    # one row per source; the global span comes from a window over those rows
    everywhere = Window.partitionBy()
    calendar = (
        landings.groupBy("source")
        .agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi"))
        .select(
            "source",
            F.min("lo").over(everywhere).alias("lo"),
            F.max("hi").over(everywhere).alias("hi"),
        )
        .select("source", F.explode(F.sequence("lo", "hi")).alias("load_date"))
    )
    j = calendar.join(per_day, ["source", "load_date"], "left")
    on_time = F.unix_seconds("first_landed_at") < cutoff_seconds("load_date", 1, cutoff_hour)
    status = (
        F.when(F.col("first_landed_at").isNull(), F.lit("missing"))
        .when(on_time, F.lit("on_time"))
        .otherwise(F.lit("late"))
    )
    return j.select(
        "source",
        "load_date",
        "first_landed_at",
        F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
        status.alias("status"),
    )


def _rows_per_file(geo: DataFrame, labels: DataFrame) -> DataFrame:
    g = geo.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_rows")).withColumn(
        "source", F.lit("geo")
    )
    lab = labels.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_rows")).withColumn(
        "source", F.lit("labels")
    )
    return g.unionByName(lab)


def manifest_reconciliation(landings: DataFrame, geo: DataFrame, labels: DataFrame) -> DataFrame:
    """Claimed against delivered rows per landed file."""
    j = landings.join(_rows_per_file(geo, labels), ["source", "file_id"], "left")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("row_count").isNull(), F.lit("no_manifest"))
        .when(F.col("row_count") == actual, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "file_id", "source", "load_date", "row_count", actual.alias("actual_rows"), status.alias("status")
    )


def redelivered_files(landings: DataFrame, geo: DataFrame, labels: DataFrame) -> DataFrame:
    """Paths delivered more than once and the raw rows their repeats added."""
    first = F.min(F.struct("landed_at", "file_id")).over(Window.partitionBy("source", "file_path"))
    files = landings.select(
        "source", "file_path", "file_id", "landed_at", first.alias("_first")
    ).withColumn("_repeat", F.col("file_id") != F.col("_first.file_id"))
    rows = _rows_per_file(geo, labels)
    j = files.join(rows, ["source", "file_id"], "left")
    return (
        j.groupBy("source", "file_path")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.sum(F.when(F.col("_repeat"), F.coalesce("actual_rows", F.lit(0))).otherwise(0))
            .cast("bigint")
            .alias("repeat_rows"),
        )
        .where(F.col("deliveries") > 1)
    )

