"""Cleaning: bounds, NULL keys, one survivor per customer, label sets.

Survivor rules are aggregations, not windows: ``min``/``max`` over a struct
whose fields spell the ordering. That keeps a map-side partial aggregate, so
a customer holding a large share of all rows is pre-reduced in every map
task before the shuffle instead of landing whole in one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.functions import DEFAULT_BOUNDS, Bounds, in_bounds, out_of_range


def bounds_filter(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Rows whose easting and northing both lie in the inclusive bounds.

    NULL and NaN coordinates fail; every other column is kept unchanged.
    """
    return geo.where(in_bounds("latitud", "longitud", bounds))


def valid_geo(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Rows with a non-NULL ID and a point inside the bounds."""
    return geo.where(in_bounds("latitud", "longitud", bounds) & F.col("ID").isNotNull())


def drop_null_keys(df: DataFrame, subset: list[str]) -> DataFrame:
    """Rows with no NULL in any of the ``subset`` columns."""
    return df.dropna(how="any", subset=subset)


def dedup_first(df: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by``, ties broken by every other column.

    A ``min`` over a struct of the ordering columns and the row, so the
    choice is deterministic and the reduction happens map-side before the
    shuffle (a hot key never arrives whole in one task).
    """
    rest = [c for c in df.columns if c not in keys]
    order = [c for c in (order_by or []) if c in rest]
    tail = [c for c in rest if c not in order]
    parts = []
    for c in order + tail:
        parts += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.v_{c}").alias(c) for c in rest]).select(*df.columns)


def clean_table(df: DataFrame, table_type: str, key: str = "ID") -> DataFrame:
    """Clean by table type: locations, labels, or any other keyed table.

    'geo' gives one valid location per customer, 'labels' the event set per
    customer, and any other type drops NULL keys and keeps one row per key.
    """
    if table_type == "geo":
        return clean_geo(df)
    if table_type == "labels":
        return label_sets(df)
    return dedup_first(drop_null_keys(df, [key]), [key])


def _order_key(*parts: Column) -> Column:
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def first_record_key() -> Column:
    # earliest load_date, earliest landed_at, smallest comuna (NULL last),
    # smallest latitud, smallest longitud
    return _order_key(
        F.col("load_date"),
        F.col("landed_at"),
        F.col("comuna").isNull(),
        F.col("comuna"),
        F.col("latitud"),
        F.col("longitud"),
    )


def latest_record_key() -> Column:
    # latest load_date, latest landed_at; remaining ties as in the first rule.
    # Negating the epoch values lets one ``min`` serve both rules.
    return _order_key(
        -F.unix_date("load_date"),
        -F.unix_micros("landed_at"),
        F.col("comuna").isNull(),
        F.col("comuna"),
        F.col("latitud"),
        F.col("longitud"),
    )


def _survivor(valid: DataFrame, key: Column) -> DataFrame:
    best = valid.groupBy("ID").agg(
        F.min(F.struct(key.alias("o"), F.col("comuna"), F.col("latitud"), F.col("longitud"))).alias(
            "w"
        )
    )
    return best.select(
        "ID",
        F.col("w.comuna").alias("comuna"),
        F.col("w.latitud").alias("east"),
        F.col("w.longitud").alias("north"),
    )


def clean_geo(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """One clean location per customer ID, keeping its first valid record.

    Bounds first, then NULL IDs, then one survivor per exact ID ordered by
    load_date, landed_at, comuna (NULL last), latitud, longitud; so a valid
    record beats an earlier invalid one. Output: ID, comuna, east, north.
    """
    return _survivor(valid_geo(geo, bounds), first_record_key())


def profile_and_clean_geo(
    geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS
) -> tuple[DataFrame, DataFrame]:
    """The location profile and the clean locations from one pass over the raw rows.

    One group-by on ID carries both: per-ID partial counts, NULLs, extents
    and out-of-range rows (rolled up into the one-row profile), and the
    ID's first valid record (a conditional ``min`` over the ordering
    struct). The per-ID table is made durable once, so the raw table is
    read a single time. Returns ``(profile, clean)``, equal to
    ``profiling.geo_profile(geo)`` and ``clean_geo(geo)``.
    """
    from nearfield.operators.spatial import durable

    lat_ok = F.when(~F.isnan("latitud"), F.col("latitud"))
    lon_ok = F.when(~F.isnan("longitud"), F.col("longitud"))
    valid = in_bounds("latitud", "longitud", bounds)
    per_id = durable(
        geo.groupBy("ID").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("comuna").isNull()).alias("n_comuna"),
            F.count_if(F.col("latitud").isNull()).alias("n_lat"),
            F.count_if(F.col("longitud").isNull()).alias("n_lon"),
            F.min(lat_ok).alias("lat_min"),
            F.max(lat_ok).alias("lat_max"),
            F.min(lon_ok).alias("lon_min"),
            F.max(lon_ok).alias("lon_max"),
            F.count_if(out_of_range("latitud", "longitud", bounds)).alias("oor"),
            F.min(
                F.when(
                    valid,
                    F.struct(first_record_key().alias("o"), F.col("comuna"), F.col("latitud"), F.col("longitud")),
                )
            ).alias("w"),
        )
    )
    profile = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
        F.coalesce(F.sum(F.when(F.col("ID").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_id"),
        F.coalesce(F.sum("n_comuna"), F.lit(0)).cast("bigint").alias("null_comuna"),
        F.coalesce(F.sum("n_lat"), F.lit(0)).cast("bigint").alias("null_latitud"),
        F.coalesce(F.sum("n_lon"), F.lit(0)).cast("bigint").alias("null_longitud"),
        F.min("lat_min").alias("lat_min"),
        F.max("lat_max").alias("lat_max"),
        F.min("lon_min").alias("lon_min"),
        F.max("lon_max").alias("lon_max"),
        F.coalesce(F.sum("oor"), F.lit(0)).cast("bigint").alias("out_of_range"),
    )
    clean = per_id.where(F.col("ID").isNotNull() & F.col("w").isNotNull()).select(
        "ID",
        F.col("w.comuna").alias("comuna"),
        F.col("w.latitud").alias("east"),
        F.col("w.longitud").alias("north"),
    )
    return profile, clean


def first_valid_by_commune(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Per (ID, commune) of raw rows: row count and the group's first valid record."""
    valid = in_bounds("latitud", "longitud", bounds) & F.col("ID").isNotNull()
    return geo.groupBy("ID", "comuna").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(
            F.when(
                valid,
                F.struct(first_record_key().alias("o"), F.col("comuna"), F.col("latitud"), F.col("longitud")),
            )
        ).alias("w"),
    )


def survivors_from_groups(per: DataFrame) -> DataFrame:
    """Clean locations from ``first_valid_by_commune``: the least record per ID."""
    best = per.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.min("w").alias("w"))
    return best.where(F.col("w").isNotNull()).select(
        "ID",
        F.col("w.comuna").alias("comuna"),
        F.col("w.latitud").alias("east"),
        F.col("w.longitud").alias("north"),
    )


def clean_geo_latest(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """One clean location per customer ID, keeping its most recent valid record."""
    return _survivor(valid_geo(geo, bounds), latest_record_key())


def clean_geo_most_frequent(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """One clean location per ID: the (comuna, position) recorded most often.

    Ties go to the position whose earliest row comes first under the
    first-record ordering. Adds ``frequency``, the winning count.
    """
    per_position = (
        valid_geo(geo, bounds)
        .groupBy("ID", "comuna", "latitud", "longitud")
        .agg(F.count(F.lit(1)).alias("frequency"), F.min(first_record_key()).alias("first_seen"))
    )
    best = per_position.groupBy("ID").agg(
        F.min(
            F.struct(
                (-F.col("frequency")).alias("neg_freq"),
                F.col("first_seen"),
                F.col("comuna"),
                F.col("latitud"),
                F.col("longitud"),
                F.col("frequency"),
            )
        ).alias("w")
    )
    return best.select(
        "ID",
        F.col("w.comuna").alias("comuna"),
        F.col("w.latitud").alias("east"),
        F.col("w.longitud").alias("north"),
        F.col("w.frequency").alias("frequency"),
    )


def first_and_latest(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Per ID, its first and latest valid positions and its distinct days, in one pass."""
    pos = F.struct(F.col("latitud"), F.col("longitud"))
    return (
        valid_geo(geo, bounds)
        .groupBy("ID")
        .agg(
            F.min(F.struct(first_record_key().alias("o"), pos.alias("p"))).alias("f"),
            F.min(F.struct(latest_record_key().alias("o"), pos.alias("p"))).alias("l"),
            F.count_distinct("load_date").alias("days_seen"),
        )
        .select(
            "ID",
            "days_seen",
            F.col("f.p.latitud").alias("first_east"),
            F.col("f.p.longitud").alias("first_north"),
            F.col("l.p.latitud").alias("latest_east"),
            F.col("l.p.longitud").alias("latest_north"),
        )
    )


def label_sets(labels: DataFrame) -> DataFrame:
    """Per exact ID, the ascending array of its distinct event values.

    Rows with a NULL ID or event are dropped; every event value is kept.
    ``collect_set`` aggregates map-side, so repeats collapse before the shuffle.
    """
    return (
        labels.where(F.col("ID").isNotNull() & F.col("event").isNotNull())
        .groupBy("ID")
        .agg(F.array_sort(F.collect_set("event")).alias("events"))
    )


def label_counts(labels: DataFrame) -> DataFrame:
    """Rows per (ID, event), NULL event as its own value; NULL IDs dropped."""
    return (
        labels.where(F.col("ID").isNotNull())
        .groupBy("ID", "event")
        .agg(F.count(F.lit(1)).alias("label_rows"))
    )


def cleaning_ledger(geo: DataFrame, labels: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Rows in, dropped per cleaning reason, and kept, for both inputs.

    Each table is reduced by one group-by on ID (rows per ID with the
    reason flags summed) and one global aggregate, so the count of distinct
    survivors comes from the same pass.
    """
    g = geo.select(
        F.col("ID"),
        (~in_bounds("latitud", "longitud", bounds)).alias("bad_bounds"),
    )
    g_ids = g.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("bad_bounds")).alias("nb"),
    )
    geo_row = g_ids.agg(
        F.sum("n").alias("rows_in"),
        F.sum("nb").alias("dropped_bounds"),
        F.sum(F.when(F.col("ID").isNull(), F.col("n") - F.col("nb")).otherwise(0)).alias(
            "dropped_null_key"
        ),
        F.count_if(F.col("ID").isNotNull() & (F.col("n") > F.col("nb"))).alias("rows_out"),
    ).select(
        F.lit("geo_records").alias("table_name"),
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.col("dropped_bounds"), F.lit(0)).cast("bigint").alias("dropped_bounds"),
        F.coalesce(F.col("dropped_null_key"), F.lit(0)).cast("bigint").alias("dropped_null_key"),
        (
            F.coalesce(F.col("rows_in"), F.lit(0))
            - F.coalesce(F.col("dropped_bounds"), F.lit(0))
            - F.coalesce(F.col("dropped_null_key"), F.lit(0))
            - F.col("rows_out")
        )
        .cast("bigint")
        .alias("dropped_duplicate"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
    )

    lab = labels.select(
        "ID", (F.col("ID").isNull() | F.col("event").isNull()).alias("bad_key")
    )
    l_ids = lab.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("bad_key")).alias("nk")
    )
    label_row = l_ids.agg(
        F.sum("n").alias("rows_in"),
        F.sum("nk").alias("dropped_null_key"),
        F.count_if(F.col("ID").isNotNull() & (F.col("n") > F.col("nk"))).alias("rows_out"),
    ).select(
        F.lit("label_records").alias("table_name"),
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.lit(0).cast("bigint").alias("dropped_bounds"),
        F.coalesce(F.col("dropped_null_key"), F.lit(0)).cast("bigint").alias("dropped_null_key"),
        (
            F.coalesce(F.col("rows_in"), F.lit(0))
            - F.coalesce(F.col("dropped_null_key"), F.lit(0))
            - F.col("rows_out")
        )
        .cast("bigint")
        .alias("dropped_duplicate"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
    )
    return geo_row.unionByName(label_row)


def commune_lookup(clean: DataFrame, comuna: str, limit: int = 10) -> DataFrame:
    """The ``limit`` clean customers of one commune with the smallest IDs."""
    return (
        clean.where(F.col("comuna") == F.lit(comuna))
        .orderBy(F.col("ID").asc())
        .limit(limit)
        .select("ID", "comuna", "east", "north")
    )


def orphan_labels(labels: DataFrame, geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Label IDs with no clean location, their label rows and any raw location.

    One pass over the raw locations gives, per ID, whether it has any row
    and whether it has a valid one (which is exactly when it survives
    cleaning); labels are counted per ID and left-joined to that.
    """
    geo_ids = (
        geo.where(F.col("ID").isNotNull())
        .groupBy("ID")
        .agg(F.max(in_bounds("latitud", "longitud", bounds)).alias("has_clean"))
    )
    per_id = (
        labels.where(F.col("ID").isNotNull())
        .groupBy("ID")
        .agg(F.count(F.lit(1)).alias("label_rows"))
    )
    j = per_id.join(geo_ids, "ID", "left")
    return j.where(~F.coalesce(F.col("has_clean"), F.lit(False))).select(
        "ID",
        "label_rows",
        F.col("has_clean").isNotNull().alias("has_raw_location"),
    )


__all__ = [
    "drop_null_keys",
    "dedup_first",
    "clean_table",
    "bounds_filter",
    "valid_geo",
    "clean_geo",
    "clean_geo_latest",
    "clean_geo_most_frequent",
    "first_and_latest",
    "label_sets",
    "label_counts",
    "cleaning_ledger",
    "commune_lookup",
    "orphan_labels",
    "out_of_range",
]
