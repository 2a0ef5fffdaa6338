"""Labelled points, the pair table and per-customer proximity features.

All features derive from one exact radius self-join of the labelled points
(``radius_pairs``). Per-customer aggregates reduce pairs map-side before the
shuffle (count/sum/min partial aggregates, and ``row_number() <= k`` filters
that Spark turns into a map-side group limit), so a customer with very many
neighbours never arrives whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfield.functions import DEFAULT_RADIUS, monday_on_or_before, round_half_up, to_date_col
from nearfield.operators.spatial import durable, radius_join

PAIR_COLUMNS = (
    "customer_id",
    "east_m",
    "north_m",
    "comuna",
    "customer_events",
    "nearby_customer_id",
    "nearby_events",
    "distance_m",
)


def labelled_points(clean: DataFrame, sets: DataFrame, how: str = "inner") -> DataFrame:
    """Clean locations joined to label sets on the exact ID.

    ``how='inner'`` keeps labelled customers only; ``how='left'`` keeps every
    clean customer, with NULL events when it has no label. The label sets
    are not forced into a broadcast: they grow with the data, so Catalyst
    and adaptive execution choose the strategy from real sizes.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    return clean.join(sets, "ID", how).select("ID", "comuna", "east", "north", "events")


def radius_pairs(
    points: DataFrame, radius: float = DEFAULT_RADIUS, metric: str = "euclidean"
) -> DataFrame:
    """Every unordered pair of labelled points within ``radius``, lower ID first.

    Position and commune are the lower-ID customer's; both event arrays are
    kept, with the nearby customer's commune and position (``nearby_comuna``,
    ``nearby_east_m``, ``nearby_north_m``), so that features and lookups of
    either side need no second join.
    """
    p = radius_join(
        points,
        radius=radius,
        key="ID",
        x="east",
        y="north",
        carry=("comuna", "events"),
        metric=metric,
    )
    return _named_pairs(p)


def _named_pairs(p: DataFrame) -> DataFrame:
    return p.select(
        F.col("id_a").alias("customer_id"),
        F.col("x_a").alias("east_m"),
        F.col("y_a").alias("north_m"),
        F.col("comuna_a").alias("comuna"),
        F.col("events_a").alias("customer_events"),
        F.col("id_b").alias("nearby_customer_id"),
        F.col("events_b").alias("nearby_events"),
        F.col("distance").alias("distance_m"),
        F.col("comuna_b").alias("nearby_comuna"),
        F.col("x_b").alias("nearby_east_m"),
        F.col("y_b").alias("nearby_north_m"),
    )


def radius_pairs_manhattan(points: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Unordered pairs within ``radius`` under the L1 metric; the same grid suffices."""
    p = radius_join(points, radius=radius, key="ID", x="east", y="north", metric="manhattan")
    return p.select(
        F.col("id_a").alias("customer_id"),
        F.col("id_b").alias("nearby_customer_id"),
        F.col("distance").alias("distance_m"),
    )


def radius_pairs_all_customers(
    clean: DataFrame, sets: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Pairs over every clean customer, labelled or not (labels left-joined)."""
    points = labelled_points(clean, sets, how="left")
    p = radius_join(points, radius=radius, carry=("comuna", "events"))
    return p.select(
        F.col("id_a").alias("customer_id"),
        F.col("comuna_a").alias("comuna"),
        F.col("events_a").alias("customer_events"),
        F.col("id_b").alias("nearby_customer_id"),
        F.col("comuna_b").alias("nearby_comuna"),
        F.col("events_b").alias("nearby_events"),
        F.col("distance").alias("distance_m"),
    )


def stamp_run(df: DataFrame, run_date: str) -> DataFrame:
    """Add processing_date (the run date) and week_start (its Monday)."""
    d = to_date_col(run_date)
    return df.withColumns({"processing_date": d, "week_start": monday_on_or_before(d)})


def pair_features(pairs: DataFrame, run_date: str) -> DataFrame:
    """The data-science pair table: pairs with the unrounded distance and the run stamp."""
    return stamp_run(pairs.select(*PAIR_COLUMNS), run_date)


def neighbor_summary(pairs: DataFrame, run_date: str, with_max: bool = False) -> DataFrame:
    """BI summary per lower-ID customer and own event type (one-sided).

    Pairs are aggregated per customer first (partial aggregates), and only
    then exploded over the customer's own event array, so the explode runs
    on one row per customer instead of one per pair. Customers that are
    never the lower ID of a pair have no row. A customer's commune and events
    are the same in all its pairs. They are grouping keys because aggregates of
    strings or arrays would sort all pairs first.
    """
    per_customer = pairs.groupBy("customer_id", "comuna", F.col("customer_events").alias("events")).agg(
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
    return stamp_run(per_customer.select(*cols), run_date)


def _both_orientations(pairs: DataFrame) -> DataFrame:
    """Each pair twice, once from each member's side, from one pass over the pairs."""

    def side(me: str, comuna: str, events: str, other: str, other_events: str) -> Column:
        return F.struct(
            F.col(me).alias("me"),
            F.col(comuna).alias("my_comuna"),
            F.col(events).alias("my_events"),
            F.col(other).alias("other"),
            F.col(other_events).alias("other_events"),
            "distance_m",
        )

    lower = ("customer_id", "comuna", "customer_events")
    upper = ("nearby_customer_id", "nearby_comuna", "nearby_events")
    return pairs.select(
        F.inline(F.array(side(*lower, upper[0], upper[2]), side(*upper, lower[0], lower[2])))
    )


def neighbor_summary_symmetric(pairs: DataFrame) -> DataFrame:
    """Per customer and own event type, all neighbours, each pair credited to both."""
    # Grouped by commune and events as in ``neighbor_summary``.
    keys = ("me", F.col("my_comuna").alias("comuna"), F.col("my_events").alias("events"))
    per_customer = _both_orientations(pairs).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nearby_count"),
        F.avg("distance_m").alias("avg_distance_m"),
        F.min("distance_m").alias("min_distance_m"),
    )
    return per_customer.select(
        F.col("me").alias("customer_id"),
        "comuna",
        F.explode("events").alias("event_type"),
        F.col("nearby_count").cast("bigint").alias("nearby_count"),
        "avg_distance_m",
        "min_distance_m",
    )


def nearest_labelled_neighbor(pairs: DataFrame) -> DataFrame:
    """Closest neighbour (ties to the smaller ID) and neighbour count per customer."""
    best = _both_orientations(pairs).groupBy("me").agg(
        F.min(F.struct("distance_m", "other")).alias("b"),
        F.count(F.lit(1)).alias("neighbours"),
    )
    return best.select(
        F.col("me").alias("customer_id"),
        F.col("b.other").alias("nearest_id"),
        F.col("b.distance_m").alias("distance_m"),
        F.col("neighbours").cast("bigint").alias("neighbours"),
    )


def top_neighbors(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` closest neighbours per customer, by distance then ID.

    The ``row_number() <= k`` filter lets Spark keep at most ``k`` rows per
    customer in each map task before the shuffle.
    """
    w = Window.partitionBy("me").orderBy(F.col("distance_m").asc(), F.col("other").asc())
    ranked = _both_orientations(pairs).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        F.col("me").alias("customer_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("neighbour_id"),
        "distance_m",
        F.col("other_events").alias("neighbour_events"),
    )


def events_within_radius(
    clean: DataFrame, sets: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """For every clean customer, labelled points within ``radius`` by their event type.

    A two-table grid join of all clean customers against the labelled
    points; the labelled points (a subset of the customers) are the side
    replicated into the 3 x 3 block. Both sides derive from the clean
    customers, which are made durable once so the raw deduplication runs a
    single time. The customer's own labels never count.
    """
    clean = durable(clean.select("ID", "comuna", "east", "north"))
    points = labelled_points(clean, sets)
    j = radius_join(
        clean.select("ID", "east", "north"),
        points.select("ID", "east", "north", "events"),
        radius=radius,
        carry=(),
        right_carry=("events",),
        probe="right",
    )
    return (
        j.select("id_a", "distance", F.explode("events_b").alias("event_type"))
        .groupBy(F.col("id_a").alias("customer_id"), "event_type")
        .agg(
            F.count(F.lit(1)).alias("count_events"),
            F.avg("distance").alias("avg_distance"),
        )
        .select(
            "customer_id",
            F.col("event_type").cast("int").alias("event_type"),
            F.col("count_events").cast("bigint").alias("count_events"),
            "avg_distance",
        )
    )


def close_pairs(points: DataFrame, k: int, radius: float = DEFAULT_RADIUS) -> tuple[DataFrame, DataFrame]:
    """The pairs that hold every customer's ``k`` nearest neighbours, and each customer's number of neighbours.

    Ranking all pairs would sort them, and in a crowded place their number grows
    with the square of its customers. So a first join only keeps, per customer,
    the least distance to each of several parts of its neighbours. The ``k``-th
    least of these bounds what the second join returns.
    """
    points = durable(points)
    parts = 1 if k == 1 else 4 * k
    least = _both_orientations(radius_pairs(points, radius)).groupBy("me", F.pmod(F.xxhash64("other"), F.lit(parts)).alias("part")).agg(
        F.min("distance_m").alias("least"), F.count(F.lit(1)).alias("n")
    )
    reach = F.coalesce(F.get(F.array_sort(F.collect_list("least")), F.lit(k - 1)), F.lit(float(radius)))
    bounds = durable(least.groupBy(F.col("me").alias("ID")).agg(reach.alias("reach"), F.sum("n").alias("neighbours")))
    pairs = radius_join(points.join(bounds.select("ID", "reach"), "ID"), radius=radius, carry=("comuna", "events", "reach"))
    near = _named_pairs(pairs.where(F.col("distance") <= F.greatest("reach_a", "reach_b")))
    return near, bounds.select(F.col("ID").alias("customer_id"), "neighbours")


def event_colocation(pairs: DataFrame) -> DataFrame:
    """How often event types meet within the radius, per unordered type pair.

    Each pair contributes each distinct (min(s,t), max(s,t)) combination of
    its members' event values once.
    """
    combos = pairs.select(
        "customer_id",
        "nearby_customer_id",
        "distance_m",
        F.array_distinct(
            F.flatten(
                F.transform(
                    "customer_events",
                    lambda s: F.transform(
                        "nearby_events",
                        lambda t: F.struct(F.least(s, t).alias("a"), F.greatest(s, t).alias("b")),
                    ),
                )
            )
        ).alias("combos"),
    ).select("distance_m", F.explode("combos").alias("c"))
    return (
        combos.groupBy(F.col("c.a").alias("type_a"), F.col("c.b").alias("type_b"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.avg("distance_m").alias("avg_distance_m"))
        .select(
            F.col("type_a").cast("int"),
            F.col("type_b").cast("int"),
            F.col("pairs").cast("bigint"),
            "avg_distance_m",
        )
    )


def pairs_by_distance_band(pairs: DataFrame, band: float = 10.0, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Histogram of pair distances in ``band``-metre bands per lower-ID commune.

    A distance of exactly ``radius`` falls in the last band below it.
    """
    start = F.floor(F.col("distance_m") / F.lit(band)) * F.lit(band)
    last = F.floor(F.lit(radius / band - 1e-9)) * F.lit(band)
    b = F.least(start, last).cast("int")
    return pairs.groupBy("comuna", b.alias("band_start")).agg(
        F.count(F.lit(1)).alias("pair_count")
    )
