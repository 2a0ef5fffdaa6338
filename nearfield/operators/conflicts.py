"""Customers whose valid location records disagree, and by how much.

The spread of a customer's positions is the largest distance between two of
them, the diameter of the point set. Both ends of a diameter are vertices of
the convex hull, and the hull of a union is the hull of the partial hulls,
so the work is split in two grouped stages instead of comparing all pairs:

1. Distinct positions of each customer are split into buckets of at most
   ``bucket_points`` positions (one bucket for almost every customer) and
   each bucket is reduced to its hull vertices.
2. The surviving vertices of a customer are merged, and the diameter is the
   largest distance among them.

Both stages are ``mapInPandas`` over partitions clustered and sorted by the
group key, so one Python worker handles many small groups per Arrow batch.

Almost every customer has only a handful of positions. Those with at most
``small_points`` positions never reach Python: their positions form a
bounded array (never more than ``small_points`` elements) and the largest
distance is taken over it with higher-order functions inside the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.operators.cleaning import valid_geo

# The grouped stages run in Python workers; ship this module's functions by
# value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BUCKET_POINTS = 256
# Customers with at most this many distinct positions are measured in the JVM.
DEFAULT_SMALL_POINTS = 64


def _hull(xy: np.ndarray) -> np.ndarray:
    """Convex hull vertices of 2-D points (monotone chain); collinear points dropped."""
    pts = np.unique(xy, axis=0)
    if len(pts) <= 2:
        return pts

    def half(points: np.ndarray) -> list:
        out: list = []
        for p in points:
            while len(out) >= 2:
                (ox, oy), (ax, ay) = out[-2], out[-1]
                if (ax - ox) * (p[1] - oy) - (ay - oy) * (p[0] - ox) <= 0:
                    out.pop()
                else:
                    break
            out.append((p[0], p[1]))
        return out

    lower = half(pts)
    upper = half(pts[::-1])
    return np.array(lower[:-1] + upper[:-1], dtype=float)


def _diameter(xy: np.ndarray) -> float:
    h = _hull(xy)
    if len(h) < 2:
        return 0.0
    best = 0.0
    for i in range(len(h) - 1):
        d = h[i + 1 :] - h[i]
        best = max(best, float(np.max(d[:, 0] * d[:, 0] + d[:, 1] * d[:, 1])))
    return float(np.sqrt(best))


def _by_group(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Yield complete groups from key-sorted batches, carrying a group across batches."""
    pending: pd.DataFrame | None = None
    for batch in batches:
        if pending is not None:
            batch = pd.concat([pending, batch], ignore_index=True)
        if batch.empty:
            continue
        last = tuple(batch.iloc[-1][k] for k in keys)
        is_last = np.ones(len(batch), dtype=bool)
        for k, v in zip(keys, last):
            is_last &= (batch[k] == v).to_numpy()
        done, pending = batch[~is_last], batch[is_last]
        for key, g in done.groupby(keys, sort=False):
            yield key, g
    if pending is not None and not pending.empty:
        for key, g in pending.groupby(keys, sort=False):
            yield key, g


def _hull_stage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, xs, ys = [], [], []
    for (cid, _b), g in _by_group(batches, ["ID", "b"]):
        h = _hull(g[["x", "y"]].to_numpy(dtype=float))
        ids.extend([cid] * len(h))
        xs.extend(h[:, 0].tolist())
        ys.extend(h[:, 1].tolist())
        if len(ids) >= 10_000:
            yield pd.DataFrame({"ID": ids, "x": xs, "y": ys})
            ids, xs, ys = [], [], []
    yield pd.DataFrame({"ID": ids, "x": xs, "y": ys})


def _diameter_stage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, ds = [], []
    for (cid,), g in _by_group(batches, ["ID"]):
        ids.append(cid)
        ds.append(_diameter(g[["x", "y"]].to_numpy(dtype=float)))
        if len(ids) >= 10_000:
            yield pd.DataFrame({"ID": ids, "max_spread_m": ds})
            ids, ds = [], []
    yield pd.DataFrame({"ID": ids, "max_spread_m": ds})


def max_spread(positions: DataFrame, bucket_points: int = DEFAULT_BUCKET_POINTS) -> DataFrame:
    """Diameter per ID of distinct positions ``(ID, x, y, n_pos)``; n_pos counts the ID's positions."""
    nb = F.greatest(F.lit(1), F.ceil(F.col("n_pos") / F.lit(bucket_points)))
    bucketed = positions.select(
        "ID",
        F.pmod(F.xxhash64("x", "y"), nb).cast("int").alias("b"),
        F.col("x").cast("double").alias("x"),
        F.col("y").cast("double").alias("y"),
    )
    hulls = (
        bucketed.repartition("ID", "b")
        .sortWithinPartitions("ID", "b")
        .mapInPandas(_hull_stage, "ID string, x double, y double")
    )
    return (
        hulls.repartition("ID")
        .sortWithinPartitions("ID")
        .mapInPandas(_diameter_stage, "ID string, max_spread_m double")
    )


def _array_diameter(points: F.Column) -> F.Column:
    """Largest distance within a short array of (x, y) structs."""

    def widest(p: F.Column) -> F.Column:
        d2 = F.transform(
            points,
            lambda q: (p["x"] - q["x"]) * (p["x"] - q["x"]) + (p["y"] - q["y"]) * (p["y"] - q["y"]),
        )
        return F.aggregate(d2, F.lit(0.0), lambda acc, v: F.greatest(acc, v))

    best = F.aggregate(F.transform(points, widest), F.lit(0.0), lambda acc, v: F.greatest(acc, v))
    return F.sqrt(best)


def position_conflicts(
    geo: DataFrame,
    bucket_points: int = DEFAULT_BUCKET_POINTS,
    small_points: int = DEFAULT_SMALL_POINTS,
) -> DataFrame:
    """Customers with two or more distinct valid positions, their spread and same-day flag."""
    from nearfield.operators.spatial import durable

    # one pass over the raw rows: rows per (ID, day, position), kept durable
    # because positions and same-day conflicts both derive from it
    daily = durable(
        valid_geo(geo)
        .groupBy("ID", "load_date", "latitud", "longitud")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pos = daily.groupBy("ID", "latitud", "longitud").agg(F.sum("n").alias("n"))
    per_id = pos.groupBy("ID").agg(
        F.sum("n").cast("bigint").alias("valid_rows"),
        F.count(F.lit(1)).cast("bigint").alias("positions"),
    ).where(F.col("positions") >= 2)
    same_day = (
        daily.groupBy("ID", "load_date")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("ID")
        .agg(F.max(F.col("k") > 1).alias("same_day"))
    )
    sized = pos.join(per_id.select("ID", F.col("positions").alias("n_pos")), "ID").select(
        "ID", F.col("latitud").alias("x"), F.col("longitud").alias("y"), "n_pos"
    )
    small = (
        sized.where(F.col("n_pos") <= small_points)
        .groupBy("ID")
        .agg(F.collect_list(F.struct("x", "y")).alias("pts"))
        .select("ID", _array_diameter(F.col("pts")).alias("max_spread_m"))
    )
    large = max_spread(sized.where(F.col("n_pos") > small_points), bucket_points)
    spread = small.unionByName(large)
    return (
        per_id.join(spread, "ID")
        .join(same_day, "ID")
        .select("ID", "valid_rows", "positions", "max_spread_m", "same_day")
    )
