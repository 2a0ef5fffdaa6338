"""Exact fixed-radius joins expressed as grid equi-joins.

A distance-only join condition plans as a nested loop in Spark. Here every
point is placed in a square cell slightly wider than the radius, so two
points within the radius always sit in the same or adjacent cells. One side
is probed into the neighbouring cells and joined to the other side on the
cell key; the exact distance test is a residual predicate of that join.

Self-joins probe only five "forward" cells (the cell itself and four of its
eight neighbours), which finds every unordered pair exactly once; inside the
same cell the lower key probes the higher. Two-table joins probe all nine.

Skew: a crowded cell of m points produces on the order of m^2 candidates,
which would all land in one task, and size-based adaptive skew handling does
not see it because the input rows are small. The join therefore first counts
points per cell (a partial aggregate), derives for each crowded target cell a
probe split ``kp`` and a home split ``kh`` so that each (cell, probe bucket,
home bucket) task holds at most ``cell_load`` rows of each side, and
replicates probe rows ``kh`` times and home rows ``kp`` times for those cells
only. The hot-cell table is counted and broadcast while it is small, and joined
like any other table beyond that.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.functions import DEFAULT_RADIUS, cell_index, finite

# Cell offsets probed by a self-join: each unordered pair of cells once.
FORWARD_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
# Cell offsets probed by a two-table join: the full 3 x 3 block.
BLOCK_OFFSETS = tuple((dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))

# Rows of one side above which a target cell is split across tasks.
DEFAULT_CELL_LOAD = 2048
# A hot-cell table of at most so many rows is broadcast; a larger one is joined.
BROADCAST_CELLS = 200_000
# Relative widening of the internal grid so that rounding at a cell edge
# can never separate two points that are within the radius.
_CELL_MARGIN = 1e-9

METRICS = ("euclidean", "manhattan")


def _grid(
    df: DataFrame, key: str, x: str, y: str, carry: Sequence[str], size: float, by: Sequence[str]
) -> DataFrame:
    return df.where(F.col(key).isNotNull() & finite(x) & finite(y)).select(
        *[F.col(c).alias(f"_g_{c}") for c in by],
        F.col(key).alias("_k"),
        F.col(x).cast("double").alias("_x"),
        F.col(y).cast("double").alias("_y"),
        *[F.col(c).alias(f"_c_{c}") for c in carry],
        cell_index(x, size).alias("_cx"),
        cell_index(y, size).alias("_cy"),
    )


def _offsets_col(offsets: Sequence[tuple[int, int]]) -> Column:
    return F.array(
        *[F.struct(F.lit(dx).alias("_dx"), F.lit(dy).alias("_dy")) for dx, dy in offsets]
    )


def _hot_cells(
    probe: DataFrame,
    home: DataFrame,
    offsets: Sequence[tuple[int, int]],
    cell_load: int,
    same_input: bool,
    groups: Sequence[str],
) -> DataFrame:
    """Target cells whose probe or home load exceeds ``cell_load``, with their splits.

    One aggregation: every probe point contributes 1 to the probe load of
    each target cell it probes, every home point 1 to the home load of its
    own cell. The partial aggregate folds these per map task, so the shuffle
    carries at most one row per (task, target cell).
    """
    g = list(groups)

    def loads(df: DataFrame, as_probe: bool, as_home: bool) -> Column:
        parts = []
        if as_probe:
            parts += [
                F.struct(
                    (F.col("_cx") + F.lit(dx)).alias("_tx"),
                    (F.col("_cy") + F.lit(dy)).alias("_ty"),
                    F.lit(1).alias("_p"),
                    F.lit(0).alias("_h"),
                )
                for dx, dy in offsets
            ]
        if as_home:
            parts.append(
                F.struct(
                    F.col("_cx").alias("_tx"),
                    F.col("_cy").alias("_ty"),
                    F.lit(0).alias("_p"),
                    F.lit(1).alias("_h"),
                )
            )
        return F.inline(F.array(*parts))

    if same_input:
        contrib = home.select(*g, loads(home, True, True))
    else:
        contrib = probe.select(*g, loads(probe, True, False)).unionByName(
            home.select(*g, loads(home, False, True))
        )
    load = contrib.groupBy(*g, "_tx", "_ty").agg(
        F.sum("_p").alias("_p"), F.sum("_h").alias("_h")
    )
    return (
        load.where((F.col("_h") > 0) & ((F.col("_p") > cell_load) | (F.col("_h") > cell_load)))
        .select(
            *g,
            "_tx",
            "_ty",
            F.ceil(F.col("_p") / F.lit(cell_load)).cast("int").alias("_kp"),
            F.ceil(F.col("_h") / F.lit(cell_load)).cast("int").alias("_kh"),
        )
    )


def _buckets(df: DataFrame, hot: DataFrame, own: str, other: str, groups: Sequence[str]) -> DataFrame:
    """Attach this side's bucket (by key hash) and replicate across the other side's."""
    joined = df.join(hot, [*groups, "_tx", "_ty"], "left")
    k_own = F.coalesce(F.col(f"_k{own}"), F.lit(1))
    k_other = F.coalesce(F.col(f"_k{other}"), F.lit(1))
    return joined.select(
        *[c for c in df.columns],
        F.pmod(F.xxhash64("_k"), k_own).cast("int").alias(f"_b{own}"),
        F.explode(
            F.when(k_other > 1, F.sequence(F.lit(0), k_other - 1)).otherwise(F.array(F.lit(0)))
        ).alias(f"_b{other}"),
    )


def radius_join(
    left: DataFrame,
    right: DataFrame | None = None,
    *,
    radius: float = DEFAULT_RADIUS,
    key: str = "ID",
    x: str = "east",
    y: str = "north",
    carry: Sequence[str] = (),
    right_carry: Sequence[str] | None = None,
    by: Sequence[str] = (),
    metric: str = "euclidean",
    cell_load: int = DEFAULT_CELL_LOAD,
    materialize: bool | None = None,
    probe: str = "left",
) -> DataFrame:
    """All pairs of points at most ``radius`` apart, exactly, via a grid join.

    Self-join (``right`` is None): one row per unordered pair of distinct
    keys, oriented so that ``id_a`` is the lower key in byte order.
    Two-table join: one row per (left row, right row) with different keys;
    ``_a`` columns come from ``left`` and ``_b`` columns from ``right``.

    Output columns: ``id_a``, ``x_a``, ``y_a``, each carried column ``c`` as
    ``c_a``, the same with ``_b``, and ``distance``. Points pair only when
    their ``by`` columns are equal (say, the same delivery day); those
    columns lead the output. Rows with a NULL key or
    a NULL, NaN or infinite coordinate never pair. Both 0 and exactly
    ``radius`` qualify. ``metric`` is 'euclidean' or 'manhattan'.

    In a two-table join one side is replicated into the 3 x 3 block of
    cells and the other stays in its own cell; ``probe`` ('left' or
    'right') names the replicated side. Choose the smaller one: the shuffle
    carries nine rows per probing point and one per home point. Output
    columns keep their ``_a`` = left, ``_b`` = right meaning either way.

    The gridded points feed three branches (probe rows, home rows and the
    hot-cell loads), and Catalyst prunes each branch differently, so their
    upstream shuffles are not all reused. With ``materialize`` (the default
    whenever the session has a checkpoint folder) the gridded points are
    checkpointed once to that shared folder, so the upstream work (typically
    deduplication of the raw table) runs once and the join's lineage starts
    from durable storage.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    if probe not in ("left", "right"):
        raise ValueError(f"probe must be 'left' or 'right', got {probe!r}")
    if right is not None and probe == "right":
        flipped = radius_join(
            right,
            left,
            radius=radius,
            key=key,
            x=x,
            y=y,
            carry=list(carry if right_carry is None else right_carry),
            right_carry=list(carry),
            by=by,
            metric=metric,
            cell_load=cell_load,
            materialize=materialize,
        )
        return _swap_sides(flipped, by)
    if not radius > 0:
        raise ValueError("radius must be positive")
    self_join = right is None
    right_carry = list(carry if right_carry is None else right_carry)
    size = float(radius) * (1.0 + _CELL_MARGIN)
    offsets = FORWARD_OFFSETS if self_join else BLOCK_OFFSETS

    by = list(by)
    groups = [f"_g_{c}" for c in by]
    probe_src = _grid(left, key, x, y, carry, size, by)
    home_src = probe_src if self_join else _grid(right, key, x, y, right_carry, size, by)
    if materialize is None:
        materialize = bool(left.sparkSession.sparkContext.getCheckpointDir())
    if materialize:
        probe_src = probe_src.checkpoint(eager=True)
        home_src = probe_src if self_join else home_src.checkpoint(eager=True)

    hot = _hot_cells(probe_src, home_src, offsets, cell_load, self_join, groups)
    if materialize:
        hot = hot.checkpoint(eager=True)
        if hot.count() <= BROADCAST_CELLS:
            hot = F.broadcast(hot)

    probe = probe_src.select(
        "*", F.inline(_offsets_col(offsets))
    ).select(
        "*",
        (F.col("_cx") + F.col("_dx")).alias("_tx"),
        (F.col("_cy") + F.col("_dy")).alias("_ty"),
    )
    probe = _buckets(probe.drop("_cx", "_cy"), hot, "p", "h", groups)
    home = _buckets(
        home_src.select("*", F.col("_cx").alias("_tx"), F.col("_cy").alias("_ty")).drop("_cx", "_cy"),
        hot,
        "h",
        "p",
        groups,
    )

    a = probe.select([F.col(c).alias(f"a{c}") for c in probe.columns])
    b = home.select([F.col(c).alias(f"b{c}") for c in home.columns])
    ddx = F.col("a_x") - F.col("b_x")
    ddy = F.col("a_y") - F.col("b_y")
    if metric == "euclidean":
        close = ddx * ddx + ddy * ddy <= F.lit(float(radius) * float(radius))
        dist = F.sqrt(ddx * ddx + ddy * ddy)
    else:
        close = F.abs(ddx) + F.abs(ddy) <= F.lit(float(radius))
        dist = F.abs(ddx) + F.abs(ddy)
    if self_join:
        same_cell = (F.col("a_dx") == 0) & (F.col("a_dy") == 0)
        keys_ok = F.when(same_cell, F.col("a_k") < F.col("b_k")).otherwise(
            F.col("a_k") != F.col("b_k")
        )
    else:
        keys_ok = F.col("a_k") != F.col("b_k")
    cond = F.lit(True)
    for gcol in groups:
        cond = cond & (F.col(f"a{gcol}") == F.col(f"b{gcol}"))
    cond = (
        cond
        & (F.col("a_tx") == F.col("b_tx"))
        & (F.col("a_ty") == F.col("b_ty"))
        & (F.col("a_bp") == F.col("b_bp"))
        & (F.col("a_bh") == F.col("b_bh"))
        & keys_ok
        & close
    )
    joined = a.join(b, cond, "inner")

    if self_join:
        lo = F.col("a_k") < F.col("b_k")

        def side(name_a: str, name_b: str) -> tuple[Column, Column]:
            return (
                F.when(lo, F.col(name_a)).otherwise(F.col(name_b)),
                F.when(lo, F.col(name_b)).otherwise(F.col(name_a)),
            )

        cols: list[Column] = [F.col(f"a{gcol}").alias(c) for gcol, c in zip(groups, by)]
        ka, kb = side("a_k", "b_k")
        xa, xb = side("a_x", "b_x")
        ya, yb = side("a_y", "b_y")
        cols += [ka.alias("id_a"), xa.alias("x_a"), ya.alias("y_a")]
        carried_b = []
        for c in carry:
            ca, cb = side(f"a_c_{c}", f"b_c_{c}")
            cols.append(ca.alias(f"{c}_a"))
            carried_b.append(cb.alias(f"{c}_b"))
        cols += [kb.alias("id_b"), xb.alias("x_b"), yb.alias("y_b"), *carried_b]
        return joined.select(*cols, dist.alias("distance"))

    return joined.select(
        *[F.col(f"a{gcol}").alias(c) for gcol, c in zip(groups, by)],
        F.col("a_k").alias("id_a"),
        F.col("a_x").alias("x_a"),
        F.col("a_y").alias("y_a"),
        *[F.col(f"a_c_{c}").alias(f"{c}_a") for c in carry],
        F.col("b_k").alias("id_b"),
        F.col("b_x").alias("x_b"),
        F.col("b_y").alias("y_b"),
        *[F.col(f"b_c_{c}").alias(f"{c}_b") for c in right_carry],
        dist.alias("distance"),
    )


def durable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's checkpoint folder when one is set.

    Used where one derived table feeds several branches of a plan, so its
    upstream work runs once; without a checkpoint folder the plan is left
    lazy.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def stored(df: DataFrame) -> DataFrame:
    """Like ``durable``, for tables from which a loop derives its next ones.

    A checkpoint keeps the size that Spark estimated for its plan, and the
    estimate of a join is a product. Over many rounds these numbers grow until
    they fill the memory. A Parquet table is estimated by its real size.
    """
    folder = df.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        return df
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _swap_sides(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exchange the ``_a`` and ``_b`` columns of a two-table join result."""
    sides = [c for c in df.columns if c not in by and c != "distance"]
    a_cols = [c for c in sides if c.endswith("_a")]
    b_cols = [c for c in sides if c.endswith("_b")]
    return df.select(
        *by,
        *[F.col(c).alias(c[:-2] + "_a") for c in b_cols],
        *[F.col(c).alias(c[:-2] + "_b") for c in a_cols],
        "distance",
    )


def cell_counts(points: DataFrame, x: str = "east", y: str = "north", size: float = DEFAULT_RADIUS) -> DataFrame:
    """Points per grid cell ``(floor(x/size), floor(y/size))``."""
    return (
        points.where(finite(x) & finite(y))
        .groupBy(cell_index(x, size).alias("cell_x"), cell_index(y, size).alias("cell_y"))
        .agg(F.count(F.lit(1)).alias("points"))
    )


_COUNT = "decimal(18,0)"  # products of two counts stay exact


def _exact(column: str) -> Column:
    return F.col(column).cast(_COUNT)


def pair_volume_estimate(
    points: DataFrame, x: str = "east", y: str = "north", size: float = DEFAULT_RADIUS
) -> DataFrame:
    """Size a radius join before running it, without forming any pair.

    Counts points per cell (partial aggregate), then joins each occupied cell
    to its forward neighbours' counts to sum candidate products: same cell
    n(n-1)/2, adjacent cells n1*n2. One row: points, naive_pairs,
    grid_candidates, fullest_cell_points, occupied_cells.
    """
    counts = cell_counts(points, x, y, size)
    fwd = [o for o in FORWARD_OFFSETS if o != (0, 0)]
    probes = counts.select(
        "cell_x", "cell_y", F.col("points").alias("_n"), F.inline(_offsets_col(fwd))
    ).select(
        (F.col("cell_x") + F.col("_dx")).alias("cell_x"),
        (F.col("cell_y") + F.col("_dy")).alias("cell_y"),
        "_n",
    )
    # per occupied cell: its own count and the candidates with its forward neighbours
    per_cell = counts.join(
        probes.groupBy("cell_x", "cell_y").agg(F.sum("_n").alias("_back")),
        ["cell_x", "cell_y"],
        "left",
    )
    totals = per_cell.agg(
        F.sum("points").alias("_pts"),
        F.sum(_exact("points") * (_exact("points") - 1)).alias("_within"),
        F.sum(_exact("points") * F.coalesce(_exact("_back"), F.lit(0))).alias("_cross"),
        F.max("points").alias("fullest_cell_points"),
        F.count(F.lit(1)).alias("occupied_cells"),
    )
    n = F.coalesce(F.col("_pts"), F.lit(0)).cast("bigint")
    return totals.select(
        n.alias("points"),
        (n.cast(_COUNT) * (n.cast(_COUNT) - 1) / 2).cast("bigint").alias("naive_pairs"),
        (F.coalesce(F.col("_within") / 2, F.lit(0)) + F.coalesce(F.col("_cross"), F.lit(0)))
        .cast("bigint")
        .alias("grid_candidates"),
        F.coalesce(F.col("fullest_cell_points"), F.lit(0)).cast("bigint").alias("fullest_cell_points"),
        F.col("occupied_cells").cast("bigint").alias("occupied_cells"),
    )


def hot_cells_topk(
    clean: DataFrame, k: int = 20, x: str = "east", y: str = "north", size: float = DEFAULT_RADIUS
) -> DataFrame:
    """The ``k`` grid cells with the most clean customers, ranked.

    Ties go to the smaller cell_x, then cell_y. ``comuna_count`` counts the
    distinct non-NULL communes among the cell's customers. The top-k is a
    bounded ``TakeOrderedAndProject`` over the per-cell aggregate.
    """
    per_cell = clean.where(finite(x) & finite(y)).groupBy(
        cell_index(x, size).alias("cell_x"), cell_index(y, size).alias("cell_y")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_distinct("comuna").alias("comuna_count"),
    )
    top = per_cell.orderBy(F.col("customers").desc(), "cell_x", "cell_y").limit(k)
    # k rows: ranking them in one partition is bounded work.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("customers").desc(), "cell_x", "cell_y")
    return top.select(
        "cell_x",
        "cell_y",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("comuna_count").cast("bigint").alias("comuna_count"),
        F.row_number().over(w).cast("int").alias("cell_rank"),
    )


def cell_occupancy(valid: DataFrame, size: float = DEFAULT_RADIUS) -> DataFrame:
    """Distinct customers and rows per delivery day and grid cell of valid records."""
    return valid.groupBy(
        "load_date",
        cell_index("latitud", size).alias("cell_x"),
        cell_index("longitud", size).alias("cell_y"),
    ).agg(
        F.count_distinct("ID").alias("customers"),
        F.count(F.lit(1)).alias("records"),
    )
