"""Whitening of embeddings through a QR reduction and a bidiagonal qd solver.

Whitened vectors have uncorrelated entries of variance one, so no direction
that all embeddings share dominates their distances. The directions are found
without ever forming the covariance matrix, which would square the condition:

1. Tasks reduce their centred vectors block by block to the triangle R of a QR
   factorisation, and triangles are stacked and reduced again until one is left.
2. Householder reflections turn that R, whose size is the dimension, into a
   bidiagonal matrix.
3. Shifted differential quotient-difference steps (dqds) give its singular values.
4. A twisted factorisation for each wanted value gives its direction.

The covariance is taken over distinct vectors, so copies have no extra weight.
Coordinates are whole numbers (``SCALE`` steps a unit), which keeps sums exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.sources.tables import read_table

SCALE = 64
SHIFT = 1_000_000
LARGEST = 2**52  # coordinates beyond it count as it
COMPONENTS = 16
FAN_IN = 16  # triangles that one task stacks
CLOSE = 1e-3  # relative distance of singular values whose directions are kept apart explicitly
EPS = np.finfo(float).eps


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) of B, where R = U B V' with orthogonal U and V."""
    work = np.array(r, float)
    n = work.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        """Unit h for which x - 2 h (h'x) has only a first entry."""
        if not np.any(x[1:]):
            return None
        h = x / np.abs(x).max()
        h[0] += np.copysign(np.linalg.norm(h), h[0])
        return h / np.linalg.norm(h)

    for k in range(n):
        h = reflector(work[k:, k])
        if h is not None:
            work[k:, k:] -= 2 * np.outer(h, h @ work[k:, k:])
        h = reflector(work[k, k + 1 :]) if k + 1 < n else None
        if h is not None:
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return np.diag(work).copy(), np.diag(work, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One dqds transform: (q, e, d) afterwards, or None if the shift exceeds the least eigenvalue."""
    d = q[0] - shift
    new_q, new_e, ds = [], [], [d]
    for e_i, q_next in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + e_i
        ratio = q_next / total if total > 0 else 0.0
        new_q.append(total)
        new_e.append(e_i * ratio)
        d = (d * ratio if total > 0 else q_next) - shift
        ds.append(d)
    return None if d < 0 else (new_q + [d], new_e, ds)


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Singular values of an upper bidiagonal matrix, largest first, each to high relative accuracy."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    found: list[float] = []
    blocks = [(list((diagonal / scale) ** 2), list((above / scale) ** 2), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (moved + min(q[i], q[i + 1]))), None)
            if cut is not None:  # the parts on both sides no longer touch
                blocks.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
            if len(q) == 1:
                found.append(moved + q[0])
                break
            # Without a shift, the sum of 1/d is that of the inverse eigenvalues: it bounds the least one.
            plain = _qd_step(q, e, 0.0)
            least = min(plain[2])
            shift = 1 / sum(1 / d for d in plain[2]) * (1 - 8 * EPS) if least > 0 else 0.0
            step = None
            for guess in (least * (1 - 1e-3), (shift + least) / 2, shift):
                if shift > 0 and (step := _qd_step(q, e, guess)):
                    moved += guess
                    break
            q, e, _ = step or plain
    return np.sqrt(np.sort(found)[::-1]) * scale


def singular_directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, of an upper bidiagonal matrix for some of its singular values."""
    n, found = len(diagonal), []
    q, e, off = diagonal**2, above**2, diagonal[:-1] * above
    tiny = EPS**2 * max(q.max(initial=0), e.max(initial=0))
    random = np.random.default_rng(0)

    def pivot(a: float, b: float = 0.0) -> tuple[float, float]:
        """(a + b, a), moved away from a sum of zero."""
        return (a + b, a) if abs(a + b) > tiny else (tiny, tiny - b)

    for j, value in enumerate(values):
        shift = value**2
        down, up, s, p = np.empty(n), np.empty(n), np.empty(n), np.empty(n)
        s[0], p[-1] = -shift, q[-1] - shift
        for i in range(n - 1):
            down[i], s[i] = pivot(s[i], q[i])
            s[i + 1] = s[i] * e[i] / down[i] - shift
        for i in range(n - 2, -1, -1):
            up[i + 1], p[i + 1] = pivot(p[i + 1], e[i])
            p[i] = p[i + 1] * q[i] / up[i + 1] - shift
        twists = s + p + shift
        k = int(np.abs(twists).argmin())
        middle = np.r_[down[:k], pivot(twists[k])[0], up[k + 1 :]]
        low, high = off[:k] / down[:k], off[k:] / up[k + 1 :]

        def solve(rhs: np.ndarray) -> np.ndarray:
            """Solution of (B'B - value**2) z = rhs by the factorisation twisted at k, up to its length."""
            y = rhs.copy()
            for i in range(k):
                y[i + 1] -= low[i] * y[i]
            for i in range(n - 2, k - 1, -1):
                y[i] -= high[i - k] * y[i + 1]
            y /= middle
            for i in range(k - 1, -1, -1):
                y[i] -= low[i] * y[i + 1]
            for i in range(k, n - 1):
                y[i + 1] -= high[i - k] * y[i]
            return y / np.linalg.norm(y)

        near = [found[i] for i in range(j) if values[i] - value <= CLOSE * values[i]]
        if near:
            z = random.standard_normal(n)
            for _ in range(4):
                for _ in range(2):
                    for other in near:
                        z -= other * (other @ z)
                z = solve(z / np.linalg.norm(z))
            for other in near * 2:
                z -= other * (other @ z)
            z /= np.linalg.norm(z)
        else:
            z = solve(np.eye(1, n, k)[0])
        found.append(z)
    return np.array(found).reshape(-1, n).T


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), d)


def _grid(vectors: DataFrame, vector: str) -> DataFrame:
    """``_x``: the coordinates as whole numbers; rows without a usable vector are left out."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform(
        vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + SHIFT
    )
    return vectors.where((F.size(vector) > 0) & finite).withColumn("_x", steps)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates along the directions of most variance, scaled to variance one.

    One row for each vector and component: ``key``, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (squared distance from the mean
    times n squared; null beyond a long), ``whitened``, ``explained`` (share of
    all variance) and ``identity_error`` (how far the whitened distinct vectors'
    covariance is from the identity, at most).

    Vectors that are null, empty or hold a null or non-finite entry have no
    rows, nor have those of another length than most (the shortest, if several
    are as common). Repeated keys are vectors of their own. Directions without
    variance can't be scaled and are left out, so equal vectors alone give no rows.
    """
    rows = _grid(vectors.select(F.col(key).alias("_key"), F.col(vector).alias("_v")), "_v").select("_key", "_x")
    distinct = rows.select("_x").distinct().checkpoint()
    lengths = distinct.groupBy(F.size("_x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    d, n = lengths
    fit = distinct.where(F.size("_x") == d)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), d) - SHIFT
            whole, rest = (x >> 20).sum(0), (x & 0xFFFFF).sum(0)  # neither part can overflow
            yield pa.RecordBatch.from_pydict({"i": np.arange(d, dtype=np.int32), "a": whole, "b": rest})

    parts = fit.mapInArrow(sums, "i int, a bigint, b bigint").groupBy("i").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    total = {r.i: (r.a << 20) + r.b + n * SHIFT for r in parts.collect()}  # one row for each dimension
    mean, left = (np.array(v, np.int64) for v in zip(*(divmod(total[i], n) for i in range(d))))

    def centred(column: pa.Array) -> np.ndarray:
        return (_matrix(column, d) - mean) - left / n

    def triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, d))
        for batch in batches:
            for at in range(0, len(batch), 4 * d):
                r = np.linalg.qr(np.vstack([r, centred(batch.column(0).slice(at, 4 * d))]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"r": pa.array([r.ravel()], pa.list_(pa.float64()))})

    def stacked(table: pa.Table) -> pa.Table:
        r = np.linalg.qr(np.vstack([np.asarray(v, float).reshape(-1, d) for v in table["r"].to_pylist()]), mode="r")
        return pa.table({"part": table["part"].slice(0, 1), "r": pa.array([r.ravel()], pa.list_(pa.float64()))})

    left_over = distinct.rdd.getNumPartitions()
    level = fit.mapInArrow(triangles, "r array<double>").withColumn("part", F.spark_partition_id())
    while left_over > 1:
        level = level.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        level = level.groupBy("part").applyInArrow(stacked, "part int, r array<double>")
        left_over = -(-left_over // FAN_IN)
    r = np.array(level.first()["r"]).reshape(-1, d)  # as large as the dimension, whatever the number of vectors
    diagonal, above, v = bidiagonalise(np.vstack([r, np.zeros((d - len(r), d))]))
    values = singular_values(diagonal, above)
    wanted = values[:components][values[:components] > 8 * d * EPS * values[0]]
    if not len(wanted):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = (v @ singular_directions(diagonal, above, wanted)) * (np.sqrt(n) / wanted)
    explained = wanted**2 / (values**2).sum()
    k = len(wanted)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            z = centred(batch.column(0)) @ scaled
            total += np.vstack([z.T @ z, z.sum(0)])
        yield pa.RecordBatch.from_pydict({"i": np.arange(total.size, dtype=np.int32), "s": total.ravel()})

    moments = {r.i: r.s for r in fit.mapInArrow(products, "i int, s double").groupBy("i").agg(F.sum("s").alias("s")).collect()}
    moments = np.array([moments[i] for i in range(k * (k + 1))]).reshape(k + 1, k) / n
    error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = len(batch)
            steps = (_matrix(batch.column(1), d) - mean) * n - left  # sums of squares are exact modulo 2**64
            size = ((centred(batch.column(1)) * n) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(m), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, n)),
                    pa.array(np.repeat((steps * steps).sum(1), k), mask=np.repeat(size >= 2.0**63, k)),
                    pa.array((centred(batch.column(1)) @ scaled).ravel()),
                    pa.array(np.tile(explained, m)),
                    pa.array(np.full(m * k, error)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.where(F.size("_x") == d).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 16 directions of most variance, each scaled to variance one."""
    return whiten(read_table(spark, root, "embeddings"))
