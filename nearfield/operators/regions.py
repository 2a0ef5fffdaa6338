"""Commune analytics over raw tables, stored summaries and the pair table.

Joins of raw labels to raw locations multiply repeats on purpose: the
counts answer "how many located event records", not "how many customers".
Raw tables are first reduced to per-(ID, commune) counts on each side so the
join carries counts instead of rows; that keeps a repeated ID from fanning
out into a row explosion while giving the same multiplied totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfield.functions import round_half_up


def commune_bbox(geo: DataFrame) -> DataFrame:
    """Per commune (NULL its own group), min and max of each raw coordinate, NaN ignored."""
    lat = F.when(~F.isnan("latitud"), F.col("latitud"))
    lon = F.when(~F.isnan("longitud"), F.col("longitud"))
    return geo.groupBy("comuna").agg(
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
    )


def bbox_outliers(geo: DataFrame, boxes: DataFrame) -> DataFrame:
    """Raw rows outside their commune's trusted box (bounds inclusive).

    A NULL or NaN coordinate alone never makes an outlier.
    """
    b = boxes.select("comuna", "min_east", "max_east", "min_north", "max_north")
    j = geo.select("ID", "comuna", "latitud", "longitud").join(b, "comuna")
    x, y = F.col("latitud"), F.col("longitud")
    outside_x = ~F.isnan(x) & ((x < F.col("min_east")) | (x > F.col("max_east")))
    outside_y = ~F.isnan(y) & ((y < F.col("min_north")) | (y > F.col("max_north")))
    return j.where(F.coalesce(outside_x, F.lit(False)) | F.coalesce(outside_y, F.lit(False))).select(
        F.col("ID").alias("customer_id"),
        "latitud",
        "longitud",
        "comuna",
        "min_east",
        "max_east",
        "min_north",
        "max_north",
    )


def located_events(labels: DataFrame, geo: DataFrame, event: int) -> DataFrame:
    """Raw label rows of one event type joined to raw location rows on exact ID.

    Every matching pair of rows is kept, so repeats on either side multiply;
    NULL IDs never match.
    """
    lab = labels.where((F.col("event") == event) & F.col("ID").isNotNull()).select("ID", "event")
    return geo.where(F.col("ID").isNotNull()).join(lab, "ID")


def _located_event_rows(labels: DataFrame, geo: DataFrame, event: int) -> DataFrame:
    """(ID, weight) of label rows of one event type, pre-counted per ID."""
    return (
        labels.where((F.col("event") == event) & F.col("ID").isNotNull())
        .groupBy("ID")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def commune_event_counts(labels: DataFrame, geo: DataFrame, event: int = 2) -> DataFrame:
    """Located events of one type per commune, with their national total.

    Equivalent to counting every (label row, geo row) match: label rows are
    counted per ID, geo rows per (ID, commune), and the product is summed.
    """
    lab = _located_event_rows(labels, geo, event)
    g = geo.where(F.col("ID").isNotNull()).groupBy("ID", "comuna").agg(F.count(F.lit(1)).alias("gn"))
    per = (
        g.join(lab, "ID")
        .groupBy("comuna")
        .agg(F.sum(F.col("gn") * F.col("w")).cast("bigint").alias("total_type2_events"))
    )
    # One row per commune: the national sum is a single-partition window over
    # a table whose size is the number of communes.
    return per.select(
        "comuna",
        "total_type2_events",
        F.sum("total_type2_events").over(Window.partitionBy()).cast("bigint").alias("national_total"),
    )


def _ranked(counts: DataFrame, rank_fn) -> DataFrame:
    w = Window.orderBy(F.col("total_type2_events").desc())
    return counts.select(
        "comuna",
        "total_type2_events",
        rank_fn().over(w).cast("int").alias("national_rank"),
        round_half_up(
            F.lit(100.0) * F.col("total_type2_events") / F.col("national_total"), 4
        ).alias("pct_of_national_total"),
    )


def top_communes(counts: DataFrame, k: int = 20) -> DataFrame:
    """First ``k`` communes by located events with dense rank and share (k rows)."""
    return (
        _ranked(counts, F.dense_rank)
        .orderBy(F.col("total_type2_events").desc(), F.col("comuna").asc_nulls_last())
        .limit(k)
    )


def top_communes_rank(counts: DataFrame, k: int = 20) -> DataFrame:
    """Every commune with a competition rank of ``k`` or better, ties included."""
    return _ranked(counts, F.rank).where(F.col("national_rank") <= k)


def _located_coords(labels: DataFrame, geo: DataFrame, event: int) -> DataFrame:
    lab = _located_event_rows(labels, geo, event)
    return geo.where(F.col("ID").isNotNull()).select("ID", "comuna", "latitud", "longitud").join(
        lab, "ID"
    )


def commune_geo_stats(labels: DataFrame, geo: DataFrame, event: int = 1) -> DataFrame:
    """Coordinate statistics of located events of one type, per commune.

    Each joined geo row stands for ``w`` label rows, so sums and counts are
    weighted; extremes are unaffected by repeats.
    """
    j = _located_coords(labels, geo, event)
    lat = F.when(~F.isnan("latitud"), F.col("latitud"))
    lon = F.when(~F.isnan("longitud"), F.col("longitud"))
    w = F.col("w")
    agg = j.groupBy("comuna").agg(
        (F.sum(lat * w) / F.sum(F.when(lat.isNotNull(), w))).alias("avg_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lat).alias("min_lat"),
        (F.sum(lon * w) / F.sum(F.when(lon.isNotNull(), w))).alias("avg_lon"),
        F.max(lon).alias("max_lon"),
        F.min(lon).alias("min_lon"),
        F.sum(w).cast("bigint").alias("event_count"),
    )
    return agg.withColumn("lat_range", F.col("max_lat") - F.col("min_lat"))


def commune_deviation(stats: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Communes whose mean easting is more than ``threshold`` from the mean of means."""
    nat = F.avg("avg_lat").over(Window.partitionBy())
    with_nat = stats.withColumn("national_avg_lat", nat)
    ratio = F.try_divide(F.abs(F.col("avg_lat") - F.col("national_avg_lat")), F.col("national_avg_lat"))
    return (
        with_nat.withColumn("_r", ratio)
        .where(F.col("_r") > threshold)
        .withColumn("deviation_pct", round_half_up(F.lit(100.0) * F.col("_r"), 2))
        .drop("_r")
        .orderBy(F.col("deviation_pct").desc(), F.col("comuna").asc_nulls_last())
    )


def commune_event_ratio(summary: DataFrame) -> DataFrame:
    """Summary rows of type 1 and 2 per commune and their ratio (NULL without type 1)."""
    agg = summary.groupBy("comuna").agg(
        F.count_if(F.col("event_type") == 1).cast("bigint").alias("type1_count"),
        F.count_if(F.col("event_type") == 2).cast("bigint").alias("type2_count"),
    )
    ratio = F.when(
        F.col("type1_count") > 0,
        round_half_up(F.col("type2_count") / F.col("type1_count"), 4),
    )
    return agg.withColumn("type2_type1_ratio", ratio).orderBy(
        F.col("type2_type1_ratio").desc_nulls_last(), F.col("comuna").asc_nulls_last()
    )


def extreme_point_distance(labels: DataFrame, geo: DataFrame, event: int = 1) -> DataFrame:
    """Per commune, the distance between the located events of greatest and least easting.

    ``max``/``min`` over (easting, -northing) structs pick the extreme rows
    with their tie rule in one partial aggregate.
    """
    j = _located_coords(labels, geo, event).where(
        F.col("latitud").isNotNull()
        & F.col("longitud").isNotNull()
        & ~F.isnan("latitud")
        & ~F.isnan("longitud")
    )
    agg = j.groupBy("comuna").agg(
        F.max(F.struct(F.col("latitud").alias("x"), (-F.col("longitud")).alias("ny"))).alias("hi"),
        F.min(F.struct(F.col("latitud").alias("x"), F.col("longitud").alias("y"))).alias("lo"),
    )
    return agg.select(
        "comuna",
        F.col("hi.x").alias("max_lat"),
        (-F.col("hi.ny")).alias("max_lat_lon"),
        F.col("lo.x").alias("min_lat"),
        F.col("lo.y").alias("min_lat_lon"),
        F.sqrt(
            F.pow(F.col("hi.x") - F.col("lo.x"), 2) + F.pow(-F.col("hi.ny") - F.col("lo.y"), 2)
        ).alias("distance_m"),
    )


BROADCAST_COMMUNES = 100_000  # a table with one row per commune is broadcast up to this size


def exact_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float], width: float = 100.0) -> DataFrame:
    """Exact quantiles of ``value`` per group, as ``percentile`` interpolates them.

    Rows are first counted per group and value, which merges ties before the
    shuffle, and then per bin of ``width``. Running counts over a group's bins
    tell in which bin each wanted rank lies, and only the values of these
    bins are put in order. No task sees a whole group.

    Returns ``group`` and one column ``q_<i>`` per quantile, in order.
    """
    from nearfield.operators.spatial import durable

    counts = durable(
        df.groupBy(group, F.floor(F.col(value) / width).alias("_bin"), F.col(value).alias("_v")).agg(
            F.count(F.lit(1)).alias("_n")
        )
    )
    in_group = Window.partitionBy(group)
    bins = counts.groupBy(group, "_bin").agg(F.sum("_n").alias("_n")).select(
        group,
        "_bin",
        "_n",
        F.sum("_n").over(in_group).alias("_all"),
        (F.sum("_n").over(in_group.orderBy("_bin")) - F.col("_n")).alias("_before"),
    )
    position = {i: F.lit(float(q)) * (F.col("_all") - 1) for i, q in enumerate(qs)}
    ranks = F.array(
        *(
            F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"), rank.alias("rank"), p.alias("position"))
            for i, p in position.items()
            for side, rank in (("low", F.floor(p)), ("high", F.ceil(p)))
        )
    )
    wanted = bins.select(group, "_bin", "_n", "_before", F.inline(ranks)).where(
        (F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("_before") + F.col("_n"))
    )
    upto = F.sum("_n").over(Window.partitionBy(group, "i", "side").orderBy("_v"))
    found = (
        counts.join(wanted.drop("_n"), [group, "_bin"])
        .withColumn("_upto", upto + F.col("_before"))
        .where((F.col("rank") < F.col("_upto")) & (F.col("rank") >= F.col("_upto") - F.col("_n")))
    )

    def pick(i: int, side: str) -> Column:
        return F.max(F.when((F.col("i") == i) & (F.col("side") == side), F.col("_v")))

    per = found.groupBy(group).agg(
        *(pick(i, side).alias(f"_{side}{i}") for i in position for side in ("low", "high")),
        *(F.max(F.when(F.col("i") == i, F.col("position"))).alias(f"_p{i}") for i in position),
    )
    out = []
    for i in position:
        p, low, high = F.col(f"_p{i}"), F.col(f"_low{i}"), F.col(f"_high{i}")
        between = (F.ceil(p) - p) * low + (p - F.floor(p)) * high
        out.append(F.when(F.ceil(p) == F.floor(p), low).otherwise(between).alias(f"q_{i}"))
    return per.select(group, *out)


def commune_outliers(geo: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Raw rows strictly outside their commune's quartile fences on either axis.

    Quartiles are exact (linear interpolation between order statistics) and
    computed per commune by ``exact_quantiles``; the fences table has one
    row per commune and is joined back to the rows.
    """
    from nearfield.operators.spatial import durable

    usable = geo.where(
        F.col("comuna").isNotNull()
        & F.col("latitud").isNotNull()
        & F.col("longitud").isNotNull()
        & ~F.isnan("latitud")
        & ~F.isnan("longitud")
    ).select("ID", "comuna", "latitud", "longitud")
    qx = exact_quantiles(usable, "comuna", "latitud", [0.25, 0.75]).select(
        "comuna", F.col("q_0").alias("x1"), F.col("q_1").alias("x3")
    )
    qy = exact_quantiles(usable, "comuna", "longitud", [0.25, 0.75]).select(
        "comuna", F.col("q_0").alias("y1"), F.col("q_1").alias("y3")
    )
    q = qx.join(qy, "comuna")
    f = q.select(
        "comuna",
        (F.col("x1") - whisker * (F.col("x3") - F.col("x1"))).alias("lx"),
        (F.col("x3") + whisker * (F.col("x3") - F.col("x1"))).alias("ux"),
        (F.col("y1") - whisker * (F.col("y3") - F.col("y1"))).alias("ly"),
        (F.col("y3") + whisker * (F.col("y3") - F.col("y1"))).alias("uy"),
    )
    f = durable(f)
    if f.count() <= BROADCAST_COMMUNES:
        f = F.broadcast(f)
    j = usable.join(f, "comuna")
    bad_x = (F.col("latitud") < F.col("lx")) | (F.col("latitud") > F.col("ux"))
    bad_y = (F.col("longitud") < F.col("ly")) | (F.col("longitud") > F.col("uy"))
    return j.where(bad_x | bad_y).select(
        "ID",
        "comuna",
        "latitud",
        "longitud",
        F.when(bad_x, F.lit("latitud")).otherwise(F.lit("longitud")).alias("axis"),
        F.when(bad_x, F.col("lx")).otherwise(F.col("ly")).alias("lower_fence"),
        F.when(bad_x, F.col("ux")).otherwise(F.col("uy")).alias("upper_fence"),
    )


def labelled_coverage_by_commune(clean: DataFrame, sets: DataFrame) -> DataFrame:
    """Per commune of clean customers: customers, labelled customers, labelled share."""
    flagged = clean.select("ID", "comuna").join(
        sets.select("ID", F.lit(True).alias("_lab")), "ID", "left"
    )
    agg = flagged.groupBy("comuna").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("_lab").isNotNull()).cast("bigint").alias("labelled"),
    )
    return agg.withColumn("labelled_share", F.try_divide(F.col("labelled"), F.col("customers")))


def commune_metrics(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per commune of a labelled point: labelled and paired customers, pairs, mean distance.

    A pair across two communes counts once in each.
    """
    labelled = points.groupBy("comuna").agg(F.count(F.lit(1)).alias("labelled_customers"))
    members = pairs.select(F.col("customer_id").alias("m"), F.col("comuna").alias("c")).unionByName(
        pairs.select(F.col("nearby_customer_id").alias("m"), F.col("nearby_comuna").alias("c"))
    )
    paired = members.groupBy("c").agg(F.count_distinct("m").alias("paired_customers"))
    per_pair = pairs.select(
        F.col("distance_m"),
        F.array_distinct(F.array(F.col("comuna"), F.col("nearby_comuna"))).alias("cs"),
    ).select("distance_m", F.explode("cs").alias("c"))
    pair_stats = per_pair.groupBy("c").agg(
        F.count(F.lit(1)).alias("pair_count"), F.avg("distance_m").alias("avg_distance_m")
    )
    # communes compare with NULL as its own group on every join
    out = (
        labelled.join(paired, labelled["comuna"].eqNullSafe(paired["c"]), "left")
        .drop("c")
        .join(pair_stats, F.col("comuna").eqNullSafe(pair_stats["c"]), "left")
        .drop("c")
    )
    return out.select(
        "comuna",
        F.col("labelled_customers").cast("bigint"),
        F.coalesce("paired_customers", F.lit(0)).cast("bigint").alias("paired_customers"),
        F.coalesce("pair_count", F.lit(0)).cast("bigint").alias("pair_count"),
        "avg_distance_m",
    )


def cross_commune_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs whose members sit in two different named communes, per commune pair."""
    x = pairs.where(
        F.col("comuna").isNotNull()
        & F.col("nearby_comuna").isNotNull()
        & (F.col("comuna") != F.col("nearby_comuna"))
    )
    return x.groupBy(
        F.least("comuna", "nearby_comuna").alias("comuna_a"),
        F.greatest("comuna", "nearby_comuna").alias("comuna_b"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("pair_count"),
        F.min("distance_m").alias("min_distance_m"),
        F.avg("distance_m").alias("avg_distance_m"),
    )


def proximity_summary(summary: DataFrame, since: str) -> DataFrame:
    """Customers and proximity events per commune and event type from a start date."""
    s = summary.where(F.col("processing_date") >= F.to_date(F.lit(since)))
    return (
        s.groupBy("comuna", "event_type")
        .agg(
            F.count_distinct("customer_id").cast("bigint").alias("customer_count"),
            F.sum("nearby_count").cast("bigint").alias("proximity_events"),
        )
        .orderBy(
            F.col("proximity_events").desc(),
            F.col("comuna").asc_nulls_last(),
            F.col("event_type").asc(),
        )
    )
