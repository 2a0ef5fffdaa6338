"""Table profiling: shapes, surplus and repeated keys, NULLs, extents, events.

Every profile is a single aggregate over the table (one job, one scan).
"Surplus rows" are rows beyond one per key; "repeated keys" are keys found
on more than one row. Both treat NULL as one key value, which
``count(DISTINCT key)`` does not, so distinct keys are counted with an
explicit NULL term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.functions import DEFAULT_BOUNDS, Bounds, out_of_range


def _distinct_with_null(key: str) -> Column:
    return F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, name, simple type and row count.

    Schemas come from the DataFrames; each table is counted by one aggregate.
    """
    parts = []
    for name, df in tables.items():
        meta = [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.inline(F.array(*meta)),
                F.col("row_count").cast("bigint").alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.col("position").cast("int").alias("position"),
        "column_name",
        "data_type",
        "row_count",
    )


def surplus_rows(df: DataFrame, table_name: str, key: str = "ID") -> DataFrame:
    """Rows, distinct keys (NULL as one value) and their difference."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(_distinct_with_null(key), F.lit(0)).alias("distinct_ids"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("total_rows").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        (F.col("total_rows") - F.col("distinct_ids")).cast("bigint").alias("surplus_rows"),
    )


def duplicated_keys(df: DataFrame, table_name: str, key: str = "ID") -> DataFrame:
    """Number of key values (NULL included) found on two or more rows."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("repeated_ids"))
        .select(F.lit(table_name).alias("table_name"), F.col("repeated_ids").cast("bigint"))
    )


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column in one aggregate, unpivoted to one row per column."""
    cols = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
                    for c in cols
                ]
            )
        ),
    )


def _valid_num(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def coordinate_extent(geo: DataFrame) -> DataFrame:
    """Least and greatest easting and northing, ignoring NULL and NaN."""
    return geo.agg(
        F.min(_valid_num("latitud")).alias("lat_min"),
        F.max(_valid_num("latitud")).alias("lat_max"),
        F.min(_valid_num("longitud")).alias("lon_min"),
        F.max(_valid_num("longitud")).alias("lon_max"),
    )


def out_of_range_count(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Rows with a non-NULL coordinate outside the bounds (NaN is outside)."""
    return geo.agg(
        F.count_if(out_of_range("latitud", "longitud", bounds)).cast("bigint").alias("out_of_range")
    )


def event_distribution(labels: DataFrame) -> DataFrame:
    """Rows per event value, NULL and unexpected values included."""
    return labels.groupBy("event").agg(F.count(F.lit(1)).alias("label_rows"))


def geo_profile(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """One-row profile of the location table, computed by a single aggregate."""
    return geo.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(_distinct_with_null("ID"), F.lit(0)).alias("_ids"),
        F.count_if(F.col("ID").isNull()).alias("null_id"),
        F.count_if(F.col("comuna").isNull()).alias("null_comuna"),
        F.count_if(F.col("latitud").isNull()).alias("null_latitud"),
        F.count_if(F.col("longitud").isNull()).alias("null_longitud"),
        F.min(_valid_num("latitud")).alias("lat_min"),
        F.max(_valid_num("latitud")).alias("lat_max"),
        F.min(_valid_num("longitud")).alias("lon_min"),
        F.max(_valid_num("longitud")).alias("lon_max"),
        F.count_if(out_of_range("latitud", "longitud", bounds)).alias("out_of_range"),
    ).select(
        F.col("total_rows").cast("bigint"),
        (F.col("total_rows") - F.col("_ids")).cast("bigint").alias("surplus_rows"),
        *[
            F.col(c).cast("bigint")
            for c in ("null_id", "null_comuna", "null_latitud", "null_longitud")
        ],
        "lat_min",
        "lat_max",
        "lon_min",
        "lon_max",
        F.col("out_of_range").cast("bigint"),
    )


def label_profile(labels: DataFrame) -> DataFrame:
    """One-row profile of the label table, computed by a single aggregate."""
    ev = F.col("event")
    return labels.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(_distinct_with_null("ID"), F.lit(0)).alias("_ids"),
        F.count_if(F.col("ID").isNull()).alias("null_id"),
        F.count_if(ev.isNull()).alias("null_event"),
        F.count_if(ev == 1).alias("type1_rows"),
        F.count_if(ev == 2).alias("type2_rows"),
        F.count_if(ev.isNotNull() & ~ev.isin(1, 2)).alias("other_rows"),
    ).select(
        F.col("total_rows").cast("bigint"),
        (F.col("total_rows") - F.col("_ids")).cast("bigint").alias("surplus_rows"),
        *[
            F.col(c).cast("bigint")
            for c in ("null_id", "null_event", "type1_rows", "type2_rows", "other_rows")
        ],
    )


def numeric_summary(df: DataFrame, columns: Sequence[str] = ("latitud", "longitud")) -> DataFrame:
    """Count, min, max, mean and sample standard deviation per column, NaN ignored."""
    aggs = []
    for c in columns:
        v = _valid_num(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
        ]
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__n").cast("bigint").alias("value_count"),
                        F.col(f"{c}__min").alias("min_value"),
                        F.col(f"{c}__max").alias("max_value"),
                        F.col(f"{c}__mean").alias("mean_value"),
                        F.col(f"{c}__sd").alias("stddev_value"),
                    )
                    for c in columns
                ]
            )
        )
    )


def key_overlap(geo: DataFrame, labels: DataFrame, key: str = "ID") -> DataFrame:
    """Distinct non-NULL keys in each table and in both.

    One full outer join of the two distinct-key sets gives all three counts
    in a single aggregate.
    """
    g = geo.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_g", F.lit(1))
    lab = labels.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_l", F.lit(1))
    return g.join(lab, key, "full").agg(
        F.count("_g").cast("bigint").alias("geo_ids"),
        F.count("_l").cast("bigint").alias("label_ids"),
        F.count_if(F.col("_g").isNotNull() & F.col("_l").isNotNull()).cast("bigint").alias("shared_ids"),
    )


def daily_profile_trend(geo: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Per delivery day: rows, NULL IDs, out-of-range rows, surplus rows, late rows.

    A row is late when it landed at or after 06:00 UTC the day after its
    load_date.
    """
    from nearfield.functions import cutoff_seconds

    late = F.unix_seconds("landed_at") >= cutoff_seconds("load_date", 1, 6)
    per_id = geo.groupBy("load_date", "ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(out_of_range("latitud", "longitud", bounds)).alias("oor"),
        F.count_if(late).alias("late"),
    )
    return per_id.groupBy("load_date").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.sum(F.when(F.col("ID").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_id"),
        F.sum("oor").cast("bigint").alias("out_of_range"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
        F.sum("late").cast("bigint").alias("late_rows"),
    )


def table_profile(
    df: DataFrame, table_type: str, key: str = "ID", bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """One-row profile of any table, computed by a single aggregate.

    Row count, surplus rows per ``key`` (NULL as one value) and the NULLs of
    every column; 'geo' tables add coordinate extent and out-of-range rows,
    'labels' tables the event distribution.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    if key in df.columns:
        aggs.append(F.coalesce(_distinct_with_null(key), F.lit(0)).alias("_ids"))
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns]
    extra: list[str] = []
    if table_type == "geo":
        aggs += [
            F.min(_valid_num("latitud")).alias("lat_min"),
            F.max(_valid_num("latitud")).alias("lat_max"),
            F.min(_valid_num("longitud")).alias("lon_min"),
            F.max(_valid_num("longitud")).alias("lon_max"),
            F.count_if(out_of_range("latitud", "longitud", bounds)).alias("out_of_range"),
        ]
        extra = ["lat_min", "lat_max", "lon_min", "lon_max", "out_of_range"]
    elif table_type == "labels":
        ev = F.col("event")
        aggs += [
            F.count_if(ev == 1).alias("type1_rows"),
            F.count_if(ev == 2).alias("type2_rows"),
            F.count_if(ev.isNotNull() & ~ev.isin(1, 2)).alias("other_rows"),
        ]
        extra = ["type1_rows", "type2_rows", "other_rows"]
    wide = df.agg(*aggs)
    surplus = (
        (F.col("total_rows") - F.col("_ids")) if key in df.columns else F.lit(None)
    ).cast("bigint")
    return wide.select(
        F.col("total_rows").cast("bigint"),
        surplus.alias("surplus_rows"),
        *[F.col(f"null_{c}").cast("bigint") for c in df.columns],
        *extra,
    )
