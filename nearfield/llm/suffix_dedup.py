"""Exact removal of repeated byte strings by a distributed merge of sorted suffixes.

Every string of LENGTH bytes that starts in two places, whatever the documents,
is removed at all of them. Sorting the suffix at every byte would exchange the
corpus hundreds of times over, so suffixes are sampled: each string is charged
to its anchor, the place in it with the least hash of the next ANCHOR bytes.
Equal strings have the same anchor, so only anchors that occur twice matter.

For these, every task writes the suffixes at its anchors, each with the left
context of its strings, as sorted runs in which a suffix holds only what
differs from the one before it (front coding). A bucket of anchors gets its
runs from all tasks and merges them in a loser tree, which keeps the length of
the known common prefix with each suffix and never compares these bytes again.
Equal suffixes come out together and are settled at once; the strings of the
others are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm.words import mix
from nearfield.operators.spatial import durable
from nearfield.sources.tables import read_table

LENGTH = 400
ANCHOR = 32
PIECE = 1 << 23  # positions handled at a time in a very long text
BUCKET = 20_000  # suffixes that one task merges, on average
BATCH = 2_000  # suffixes whose strings are compared at a time; equal anchors stay together
BROADCAST_KEYS = 1_000_000

U = np.uint64
_BYTE = mix(np.arange(1, 257, dtype=U) * U(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def _anchor_piece(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the anchor's bytes, anchor) of each string of LENGTH bytes."""
    value, width, power = _BYTE[data], 1, _BASE
    while width < ANCHOR:
        value = value[:-width] * U(power) + value[width:]
        power, width = power * power % (1 << 64), 2 * width
    value = mix(value)
    least = (value & ~U(0xFFFFFF)) | np.arange(len(value), dtype=U)
    width, count = 1, LENGTH - ANCHOR + 1
    while 2 * width <= count:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = count - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    anchor = (least & U(0xFFFFFF)).astype(np.int64)
    return value[anchor].astype(np.int64), anchor


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place, first string, last string) of every anchor with the strings charged to it."""
    buffer = np.frombuffer(data, np.uint8)
    strings = len(buffer) - LENGTH + 1
    if strings <= 0:
        return (np.empty(0, np.int64),) * 4
    parts = []
    for at in range(0, strings, PIECE):
        value, anchor = _anchor_piece(buffer[at : min(len(buffer), at + PIECE + LENGTH - 1)])
        parts.append((value, anchor + at))
    value, anchor = (np.concatenate(p) for p in zip(*parts))
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return value[first], anchor[first], first, np.r_[first[1:], strings] - 1


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    end = min(len(a), len(b))
    while known < end and a[known : known + 32] == b[known : known + 32]:
        known += 32
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, end)


def front_code(suffixes: list[tuple[bytes, tuple]]) -> bytes:
    """A sorted run: of each suffix, the length shared with the one before it, and the rest."""
    run, last = [], b""
    for suffix, place in sorted(suffixes):
        shared = common_prefix(last, suffix)
        run.append((shared, suffix[shared:], place))
        last = suffix
    return pickle.dumps(run, protocol=5)


def _read_run(run: bytes) -> Iterator[tuple[int, bytes, tuple]]:
    last = b""
    for shared, rest, place in pickle.loads(run):
        last = last[:shared] + rest
        yield shared, last, place


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, bytes, tuple]]:
    """(length shared with the suffix before, suffix, place) over all runs in order.

    Each inner node of the tree keeps the loser of its last match and the
    prefix that it shares with the winner. Of two contenders, the one that
    shares more with the last output is less; bytes are compared only if both
    share as much, and only behind that prefix.
    """
    readers = [_read_run(r) for r in runs]
    leaves = 1 << max(0, len(readers) - 1).bit_length()
    heads = [next(r, None) for r in readers] + [None] * (leaves - len(readers))
    shared = [h[0] if h else -1 for h in heads]

    def less(i: int, j: int) -> tuple[int, int]:
        """(winner, loser) of two runs; the loser's shared length becomes that with the winner."""
        if shared[i] != shared[j]:
            return (i, j) if shared[i] > shared[j] else (j, i)
        if shared[i] < 0:
            return i, j
        a, b = heads[i][1], heads[j][1]
        n = common_prefix(a, b, shared[i])
        if n == len(a) or (n < len(b) and a[n] < b[n]):
            shared[j] = n
            return i, j
        shared[i] = n
        return j, i

    losers = [0] * leaves
    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = less(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if leaves > 1 else 0
    while heads[winner] is not None:
        _, suffix, place = heads[winner]
        yield shared[winner], suffix, place
        heads[winner] = next(readers[winner], None)
        shared[winner] = heads[winner][0] if heads[winner] else -1
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = less(winner, losers[node])
            node //= 2


def _repeated_strings(batch: list[tuple[bytes, list[tuple]]]) -> Iterator[tuple[object, int, int]]:
    """(document, begin, end) of what repeated strings cover, from distinct suffixes with their places.

    A place is (document, anchor, first string, last string). A suffix holds
    the bytes from the anchor to the end of the last string, then those from
    the first string to the anchor.
    """
    texts, counts = [], []
    for suffix, places in batch:
        _, anchor, first, last = places[0]
        right = last + LENGTH - anchor
        texts.append(suffix[right:] + suffix[:right])
        counts.append(last - first + 1)
    data = np.frombuffer(b"".join(texts), np.uint8)
    power = np.multiply.accumulate(np.r_[U(1), np.full(len(data), _BASE, U)])
    inverse = np.multiply.accumulate(np.r_[U(1), np.full(len(data), _INVERSE, U)])
    sums = np.r_[U(0), np.cumsum(_BYTE[data] * inverse[:-1], dtype=U)]
    begins = np.cumsum([0] + [len(t) for t in texts[:-1]])
    counts = np.array(counts)
    string = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    value = mix((sums[string + LENGTH] - sums[string]) * power[string])
    _, which, times = np.unique(value, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    for (_, places), end, n in zip(batch, np.cumsum(counts), counts):
        mine = repeated[end - n : end] if len(places) == 1 else np.ones(n, bool)
        edges = np.flatnonzero(np.diff(np.r_[False, mine, False]))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            for document, _, first, _ in places:
                yield document, first + a, first + b - 1 + LENGTH


def _merge_bucket(frame: pd.DataFrame) -> pd.DataFrame:
    out, batch = [], []
    for shared, suffix, place in merge_runs(list(frame["run"])):
        if shared < ANCHOR and len(batch) >= BATCH:
            out.extend(_repeated_strings(batch))
            batch = []
        width = (place[1] - place[2], place[3] - place[1])
        if batch and shared == len(suffix) == len(batch[-1][0]) and width == (batch[-1][1][0][1] - batch[-1][1][0][2], batch[-1][1][0][3] - batch[-1][1][0][1]):
            batch[-1][1].append(place)
        else:
            batch.append((suffix, [place]))
    if batch:
        out.extend(_repeated_strings(batch))
    return pd.DataFrame(out, columns=["doc", "begin", "end"])


def _anchor_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [anchors((t or "").encode()) for t in frame["_text"]]
        if found:
            doc = np.repeat(frame["_key"].to_numpy(), [len(f[0]) for f in found])
            yield pd.DataFrame({"anchor": np.concatenate([f[0] for f in found]), "doc": doc, "at": np.concatenate([f[1] for f in found])})


def _remove(text: str, begins: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, str, str]:
    """(bytes, removed bytes, removed runs, hash of the rest, the rest) of a text and the spans to remove."""
    data, kept, at, removed, runs = text.encode(), [], 0, 0, 0
    stop = -1
    for begin, end in sorted(zip(begins.tolist(), ends.tolist())):
        if begin > stop:
            kept.append(data[max(at, 0) : begin])
            runs += 1
            stop = begin
        removed += max(0, end - stop)
        at = stop = max(stop, end)
    rest = b"".join([*kept, data[at:]])
    return len(data), removed, runs, hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc``, ``begin``, ``end``): byte spans covered by strings that start in more than one place.

    Spans of one document may overlap. Keys must be distinct. Null, empty and
    short texts have none.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.where(F.length(text) > 0).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    found = rows.mapInPandas(_anchor_rows, f"anchor bigint, doc {kind}, at bigint")
    twice = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    places = durable(found.join(twice, "anchor").groupBy("doc").agg(F.collect_list("at").alias("_places"), F.count(F.lit(1)).alias("_n")))
    size = places.agg(F.count(F.lit(1)), F.sum("_n")).first()
    wanted = F.broadcast(places.select(F.col("doc").alias("_key"))) if size[0] <= BROADCAST_KEYS else places.select(F.col("doc").alias("_key"))
    buckets = max(1, -(-(size[1] or 0) // BUCKET))

    def write_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            runs: dict[int, list] = {}
            for doc, value, at in frame[["_key", "_text", "_places"]].itertuples(index=False):
                data = value.encode()
                hashes, place, first, last = anchors(data)
                mine = np.isin(place, at)
                for h, a, f, z in zip(*(x[mine].tolist() for x in (hashes, place, first, last))):
                    runs.setdefault(h % buckets, []).append((data[a : z + LENGTH] + data[f:a], (doc, a, f, z)))
            yield pd.DataFrame({"bucket": list(runs), "run": [front_code(r) for r in runs.values()]})

    texts = rows.join(wanted, "_key", "left_semi").join(places.withColumnRenamed("doc", "_key"), "_key")
    return texts.mapInPandas(write_runs, "bucket bigint, run binary").groupBy("bucket").applyInPandas(_merge_bucket, f"doc {kind}, begin bigint, end bigint")


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` of the bytes that stay, and the text without what is removed.

    That text also lacks characters of which only some bytes stay. A null text
    counts as empty.
    """
    spans = durable(repeated_spans(docs, key, text).groupBy("doc").agg(F.collect_list("begin").alias("_b"), F.collect_list("end").alias("_e")))
    keys = spans.select(F.col("doc").alias("_key"))
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))

    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = [_remove(*row) for row in zip(texts, begins, ends)]
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "rest"])

    result = F.pandas_udf(cut, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, rest string")
    touched = rows.join(keys, "_key", "left_semi").join(spans, F.col("_key") == F.col("doc")).select("_key", result("_text", "_b", "_e").alias("_r"))
    whole = rows.join(keys, "_key", "left_anti").select(
        "_key",
        F.octet_length("_text").cast("bigint").alias("n_bytes"),
        F.lit(0).cast("bigint").alias("n_removed"),
        F.lit(0).cast("bigint").alias("n_spans"),
        F.sha2(F.col("_text").cast("binary"), 256).alias("kept_sha256"),
        F.col("_text").alias("rest"),
    )
    return whole.unionByName(touched.select("_key", "_r.*")).withColumnsRenamed({"_key": key, "rest": text})


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, what repeated 400-byte strings take from it, and what stays."""
    return remove_repeated(read_table(spark, root, "documents").select("doc_id", "text"))
