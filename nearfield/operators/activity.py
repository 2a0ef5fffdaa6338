"""Customer activity over valid raw records: days seen, movement, weeks, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.functions import monday_on_or_before
from nearfield.operators.cleaning import first_and_latest


def customer_movement(geo: DataFrame) -> DataFrame:
    """Per ID: distinct days seen and the move between first and latest valid positions."""
    fl = first_and_latest(geo)
    dx = F.col("latest_east") - F.col("first_east")
    dy = F.col("latest_north") - F.col("first_north")
    return fl.select(
        "ID",
        F.col("days_seen").cast("bigint").alias("days_seen"),
        "first_east",
        "first_north",
        "latest_east",
        "latest_north",
        F.sqrt(dx * dx + dy * dy).alias("displacement_m"),
    )


def customer_activity_days(valid: DataFrame) -> DataFrame:
    """How many customers were seen on exactly n distinct days, per n."""
    per_id = valid.groupBy("ID").agg(F.count_distinct("load_date").alias("days_seen"))
    return per_id.groupBy(F.col("days_seen").cast("int").alias("days_seen")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


def _weekly_customers(valid: DataFrame) -> DataFrame:
    return valid.select(monday_on_or_before("load_date").alias("week_start"), "comuna", "ID")


def weekly_commune_trend(valid: DataFrame) -> DataFrame:
    """Distinct customers per week and commune, and the change from the week before.

    The previous week is found by an equi-join on (week_start - 7 days,
    commune), so no window spans a commune's whole history.
    """
    cur = (
        _weekly_customers(valid)
        .groupBy("week_start", "comuna")
        .agg(F.count_distinct("ID").cast("bigint").alias("customers"))
    )
    prev = cur.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("comuna").alias("_pc"),
        F.col("customers").alias("prev_customers"),
    )
    j = cur.join(
        prev,
        (cur["week_start"] == prev["week_start"]) & cur["comuna"].eqNullSafe(prev["_pc"]),
        "left",
    ).select(cur["week_start"], cur["comuna"], cur["customers"], F.col("prev_customers"))
    prev_c = F.coalesce(F.col("prev_customers"), F.lit(0)).cast("bigint")
    return j.select(
        "week_start",
        "comuna",
        "customers",
        prev_c.alias("prev_customers"),
        (F.col("customers") - prev_c).cast("bigint").alias("change"),
    )


def weekly_retention(valid: DataFrame) -> DataFrame:
    """Share of each week's customers seen again the following week.

    Distinct (week, ID) pairs are joined to themselves shifted by a week on
    (week, ID): a shuffle on the customer key, with no per-week window.
    """
    wk = valid.select(monday_on_or_before("load_date").alias("week_start"), "ID").distinct()
    nxt = wk.select(F.date_sub("week_start", 7).alias("week_start"), "ID").withColumn("_next", F.lit(1))
    j = wk.join(nxt, ["week_start", "ID"], "left")
    agg = j.groupBy("week_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count("_next").cast("bigint").alias("retained"),
    )
    return agg.withColumn("retention", F.try_divide(F.col("retained"), F.col("customers")))


def label_geo_day_alignment(labels: DataFrame, geo: DataFrame) -> DataFrame:
    """Per delivery day: labelled customers and how many had a valid location that day.

    The calendar is every load_date present in either raw table. Each raw
    table is read once: rows are reduced per (day, ID) with a flag (usable
    label, valid location), and both the calendar and the counts come from
    those reductions.
    """
    from nearfield.functions import in_bounds

    lab = labels.groupBy("load_date", "ID").agg(
        F.max(F.col("ID").isNotNull() & F.col("event").isNotNull()).alias("usable")
    )
    loc = geo.groupBy("load_date", "ID").agg(
        F.max(F.col("ID").isNotNull() & in_bounds("latitud", "longitud")).alias("valid")
    )
    joined = lab.join(loc, ["load_date", "ID"], "full")
    per_day = joined.groupBy("load_date").agg(
        F.count_if(F.coalesce(F.col("usable"), F.lit(False))).cast("bigint").alias("label_ids"),
        F.count_if(
            F.coalesce(F.col("usable"), F.lit(False)) & F.coalesce(F.col("valid"), F.lit(False))
        ).cast("bigint").alias("located_ids"),
    )
    return per_day.select(
        "load_date",
        "label_ids",
        "located_ids",
        F.when(F.col("label_ids") > 0, F.col("located_ids") / F.col("label_ids")).alias("located_share"),
    )


def approx_distinct_customers(geo: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per day and commune, with exact row counts.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 puts a 5%
    error five standard deviations out, and each sketch stays about 12 KB.
    """
    return (
        geo.where(F.col("ID").isNotNull())
        .groupBy("load_date", "comuna")
        .agg(
            F.approx_count_distinct("ID", rsd).cast("bigint").alias("estimated_customers"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
    )


def approx_distance_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 pair distance per lower-ID commune.

    ``percentile_approx`` returns values present in the data with a rank
    error of about 1/accuracy, from mergeable per-partition sketches.
    """
    q = F.percentile_approx("distance_m", [0.5, 0.9, 0.99], accuracy)
    return (
        pairs.groupBy("comuna")
        .agg(F.count(F.lit(1)).cast("bigint").alias("pair_count"), q.alias("q"))
        .select(
            "comuna",
            "pair_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


__all__ = [
    "customer_movement",
    "customer_activity_days",
    "weekly_commune_trend",
    "weekly_retention",
    "label_geo_day_alignment",
    "approx_distinct_customers",
    "approx_distance_quantiles",
]
