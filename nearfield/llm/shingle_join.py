"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least a threshold. The join partitions the universe of shingles
instead of comparing documents:

* Documents of similar size share a band, whose universe is hashed into
  segments. Two linked sets of about n shingles differ in at most n/4 of them,
  so of any n/4 + 1 segments that hold shingles, at least one is the same.
* Some segments of a band also index their subsets with one shingle left out.
  Such a segment still matches after one difference and so counts for two. A
  cost model decides per band how many: they write more rows, but leave fewer
  and larger segments, which unrelated documents rarely share.
* A set emits its segments in the band's order until they cover n/4 + 1
  differences. A set whose shingles fall into too few segments also emits its
  least shingles, of which any two linked sets share one.

Every candidate is verified on the whole sets. In a bucket with many members,
neighbours in one fixed order are compared first. Only members that are still
in different components afterwards are compared with each other, in blocks, by
parity bitmaps: their difference never exceeds that of the sets, so no link is
lost, and few pairs are left to verify.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nearfield.llm.words import TEXT_BITS, gram_hashes, mix, split_words, text_chunks
from nearfield.operators.clusters import component_labels
from nearfield.operators.spatial import durable
from nearfield.sources.tables import read_table

SHINGLE = 5
PERCENT = 80  # least similarity
GROWTH = 1.5  # ratio of the largest to the smallest size in a band
SHARED_COST = 20.0  # rows that a segment of a single shingle is taken to cost by false candidates
NEIGHBOURS = 3  # members of a bucket with which each is compared at first
BITMAP = 256  # least bits of a parity bitmap; sets get two to four bits a shingle
BLOCK = 2048  # members of a crowded bucket in one block
BLOCK_COLUMNS = ["set_id", "root", "n_shingles", "bitmap"]
SLAB = 1 << 18  # 64-bit words of bitmaps that are compared at a time
BROADCAST_SETS = 1_000_000  # identifiers that may be broadcast (16 MB)

U = np.uint64


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, shingle hash), the distinct shingles of each text, in order of both.

    A text with fewer words than a shingle has one: its whole sequence. A text
    without words has none.
    """
    owner, hashes = split_words(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    grams = gram_hashes(hashes, SHINGLE)
    whole = owner[: len(grams)] == owner[SHINGLE - 1 :] if len(grams) else np.empty(0, bool)
    owners, shingles = [owner[: len(grams)][whole]], [grams[whole]]
    ends = np.cumsum(sizes)
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        own = hashes[ends[i] - sizes[i] : ends[i]]
        owners.append(np.array([i]))
        shingles.append(gram_hashes(own, len(own)) + U(len(own)))
    owner, shingle = np.concatenate(owners), np.concatenate(shingles)
    order = np.argsort((owner.astype(U) << U(64 - TEXT_BITS)) | (shingle >> U(TEXT_BITS)))
    owner, shingle = owner[order], shingle[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])][: len(owner)]
    return owner[new], shingle[new]


def differences(size: np.ndarray | int) -> np.ndarray | int:
    """Most shingles in which a set of this size can differ from a linked one."""
    return size * (100 - PERCENT) // PERCENT


@lru_cache(maxsize=None)
def band(number: int) -> tuple[int, int, int]:
    """(least size, segments, segments that also index one-shingle deletions) of a band."""
    low, high = math.ceil(GROWTH**number), math.ceil(GROWTH ** (number + 1))
    largest = high * 100 // PERCENT
    need = differences(largest) + 1

    def cost(doubled: int) -> float:
        segments = need - doubled
        mean = largest / segments
        single = mean / math.expm1(mean) if mean < 500 else 0.0
        return doubled * (1 + mean) + (segments - doubled) + SHARED_COST * single * segments

    doubled = min(range(need // 2 + 1), key=cost)
    # A few more segments than needed, as some are empty in a set.
    return low, max(1, math.ceil((need - doubled) * 1.1)), doubled


def _segment_rows(number: int, owner: np.ndarray, shingle: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, signature) of the sets given by owner and shingle, under one band's partition."""
    _, segments, doubled = band(number)
    value = mix(shingle + U(0x51ED270B * (number + 1)))
    segment = (value % U(segments)).astype(np.int64)
    order = np.argsort(owner * segments + segment)
    owner, segment, value = owner[order], segment[order], mix(value[order])
    starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (segment[1:] != segment[:-1])])
    counts = np.diff(np.r_[starts, len(owner)])
    texts, places = owner[starts], segment[starts]
    sums = np.add.reduceat(value, starts)
    # What each segment covers, and how much its text's earlier segments cover.
    covers = 1 + ((places < doubled) & (counts > 1))
    total = np.cumsum(covers) - covers
    first = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]])
    before = total - np.repeat(total[first], np.diff(np.r_[first, len(texts)]))
    need = differences(size[texts]) + 1
    used = before < need
    salt = mix(places.astype(U) + U(number << 32))
    found = [(texts[used], mix(sums[used] ^ salt[used]))]
    shorter = np.repeat(used & (covers == 2), counts)
    group = np.repeat(np.arange(len(starts)), counts)[shorter]
    found.append((texts[group], mix((sums[group] - value[shorter]) ^ salt[group])))
    # Sets with too few segments: their least shingles in one order, as many as can't all differ.
    last = np.r_[first[1:], len(texts)] - 1
    sparse = texts[last][(before + covers)[last] < need[last]]
    for text in sparse:
        least = np.sort(value[owner == text])[: size[text] - -(-size[text] * PERCENT // 100) + 1]
        found.append((np.full(len(least), text), mix(least ^ U(0xABCDEF + number))))
    return np.concatenate([t for t, _ in found]), np.concatenate([s for _, s in found])


def signatures(owner: np.ndarray, shingle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, signature) of every text's set; linked sets share at least one signature."""
    size = np.bincount(owner, minlength=count)
    top = int(math.log(max(1, size.max(initial=0))) / math.log(GROWTH)) + 2
    lows = np.array([band(b)[0] for b in range(top)])
    number = np.searchsorted(lows, size, side="right") - 1
    rows = []
    for b in np.unique(number[size > 0]):
        mine = number == b
        # The smallest sets of a band can link with sets of the band below and take part in it too.
        smallest = mine & (size * PERCENT < 100 * lows[b])
        for into, these in ((b, mine), (b - 1, smallest)):
            if into >= 0 and these.any():
                part = these[owner]
                rows.append(_segment_rows(int(into), owner[part], shingle[part], size))
    if not rows:
        return np.empty(0, np.int64), np.empty(0, U)
    return np.concatenate([t for t, _ in rows]), np.concatenate([s for _, s in rows])


def _split(owner: np.ndarray, values: np.ndarray, count: int) -> list[np.ndarray]:
    """Values of each text, which are in order of their owner."""
    return np.split(values, np.searchsorted(owner, np.arange(1, count)))


def _set_ids(owner: np.ndarray, shingle: np.ndarray, count: int) -> np.ndarray:
    """64-bit identity of each text's set, alike for equal sets."""
    out = np.zeros(count, U)
    np.add.at(out, owner, mix(shingle ^ U(0x2545F4914F6CDD1D)))
    return mix(out).astype(np.int64)


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [t or "" for t in frame["_text"]]
        for a, b in text_chunks(texts):
            owner, shingle = shingle_sets(texts[a:b])
            yield pd.DataFrame(
                {
                    "_key": frame["_key"].iloc[a:b].values,
                    "n_shingles": np.bincount(owner, minlength=b - a),
                    "set_id": _set_ids(owner, shingle, b - a),
                    "bitmap": [parity_bitmap(own) for own in _split(owner, shingle, b - a)],
                }
            )


def _sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [t or "" for t in frame["_text"].drop_duplicates()]
        for a, b in text_chunks(texts):
            owner, shingle = shingle_sets(texts[a:b])
            ids = _set_ids(owner, shingle, b - a)
            text, signature = signatures(owner, shingle, b - a)
            yield pd.DataFrame({"signature": signature.astype(np.int64), "set_id": ids[text]})


def _gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [t or "" for t in frame["_text"]]
        for a, b in text_chunks(texts):
            owner, shingle = shingle_sets(texts[a:b])
            wanted = frame["set_id"].to_numpy()[a:b]
            sets = pd.DataFrame({"set_id": wanted, "shingles": _split(owner, shingle.astype(np.int64), b - a)})
            yield sets[_set_ids(owner, shingle, b - a) == wanted]  # a key may repeat with another text


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Bit i tells whether an odd number of the shingles falls on i; the size is a power of two."""
    bits = max(BITMAP, 1 << (2 * len(shingles)).bit_length())
    counts = np.bincount((shingles % U(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _same_width(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, folded to the width of the least; parities stay right."""
    width = min(map(len, bitmaps)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(m, U).reshape(-1, width)) for m in bitmaps])


def _may_link(left: np.ndarray, right: np.ndarray, both: np.ndarray) -> np.ndarray:
    """May sets with these parity bitmaps and this sum of sizes be similar enough?

    Sets of similarity s differ in at most (1 - s) / (1 + s) of their sizes.
    """
    apart = np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)
    return apart * (100 + PERCENT) <= (100 - PERCENT) * both


def _may_link_pairs(left: pd.Series, right: pd.Series, both: pd.Series) -> pd.Series:
    return pd.Series([bool(_may_link(*_same_width([a, b]), n)) for a, b, n in zip(left, right, both)], dtype=bool)


def _whole_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Ids, roots, sizes and bitmaps of each block; its rows follow each other, perhaps across frames."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        keys = frame[["signature", "_i", "_j"]].to_numpy()
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        columns = [frame[c].to_numpy() for c in BLOCK_COLUMNS]
        yield [tuple(c[a:b] for c in columns) for a, b in zip(np.r_[0, edges], edges)]
        held = frame.iloc[edges[-1] :] if len(edges) else frame
    if held is not None and len(held):
        yield [tuple(held[c].to_numpy() for c in BLOCK_COLUMNS)]


def _compare_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs within each block that are in different components and may link."""
    for blocks in _whole_blocks(frames):
        found = [np.empty((0, 2), np.int64)]
        for ids, root, size, bitmaps in blocks:
            maps = _same_width(list(bitmaps))
            step = max(1, SLAB // maps.size)
            for i in range(0, len(ids), step):
                some = slice(i, i + step)
                may = _may_link(maps[some, None], maps[i:], size[some, None] + size[i:]) & (root[some, None] != root[i:])
                left, right = np.nonzero(np.triu(may))
                found.append(np.sort(np.stack([ids[i + left], ids[i + right]], axis=1), axis=1))
        yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _verified(pairs: DataFrame, rows: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose whole sets, made again from the texts, are similar enough."""
    wanted = durable(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes, "set_id").select("set_id", F.col("least").alias("_key")))
    if wanted.count() <= BROADCAST_SETS:
        wanted = F.broadcast(wanted)
    sets = rows.join(wanted, "_key").mapInPandas(_gather, "set_id bigint, shingles array<bigint>")
    shared, all_of_both = F.size(F.array_intersect("s_a", "s_b")), F.size("s_a") + F.size("s_b")
    both = pairs.join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
    return durable(both.where(100 * shared >= PERCENT * (all_of_both - shared)).select("a", "b").distinct())


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the least key it reaches by links.

    A text that is null or has no words has an empty set, links with nothing
    and is its own component, as are rows whose key is null. Rows with equal
    texts link. Sets are known by 64-bit hashes of their shingles.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    key_type = docs.schema[key].dataType.simpleString()
    described = durable(rows.mapInPandas(_describe, f"_key {key_type}, n_shingles bigint, set_id bigint, bitmap binary"))
    copies = described.where("n_shingles > 0 and _key is not null").groupBy("set_id").agg(F.min(F.struct("_key", "n_shingles", "bitmap")).alias("_c"))
    classes = durable(copies.select("set_id", F.col("_c._key").alias("least"), "_c.n_shingles", "_c.bitmap"))

    # One shuffle by signature; members of a bucket meet in the order of their ids.
    signed = rows.where(F.col("_key").isNotNull() & F.col("_text").isNotNull()).mapInPandas(_sign, "signature bigint, set_id bigint")
    members = signed.repartition("signature").dropDuplicates(["signature", "set_id"])
    bucket = Window.partitionBy("signature")
    lags = [F.lag("set_id", i).over(bucket.orderBy("set_id")).alias(f"_{i}") for i in range(1, NEIGHBOURS + 1)]
    buckets = durable(members.select("signature", "set_id", F.count(F.lit(1)).over(bucket).alias("n"), *lags).where("n > 1"))
    pairs = (
        buckets.select(F.col("set_id").alias("b"), F.explode(F.array(*(f"_{i}" for i in range(1, NEIGHBOURS + 1)))).alias("a"))
        .where("a is not null")
        .distinct()
    )
    sides = classes.select("set_id", "n_shingles", "bitmap")
    may_link = F.pandas_udf(_may_link_pairs, "boolean")("map_a", "map_b", F.col("n_a") + F.col("n_b"))
    near = (
        pairs.join(sides.toDF("a", "n_a", "map_a"), "a")
        .join(sides.toDF("b", "n_b", "map_b"), "b")
        .where(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
        .where(may_link)
    )
    links = _verified(durable(near.select("a", "b")), rows, classes)

    # Crowded buckets that still span several components: compare those across.
    roots = component_labels(links, "a", "b").toDF("set_id", "root")
    crowded = buckets.where(F.col("n") > NEIGHBOURS + 1).select("signature", "set_id", "n")
    placed = crowded.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    spread = placed.groupBy("signature").agg(F.min("root").alias("_r"), F.max("root").alias("_s"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("_m")).where("_r <> _s")
    once = spread.groupBy("_m").agg(F.min("signature").alias("signature"))  # equal buckets once
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / BLOCK)).cast("int")
    compared = (
        placed.join(once.select("signature"), "signature")
        .join(sides, "set_id")
        .withColumn("_mine", mine)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("signature", F.least("_mine", "_other").alias("_i"), F.greatest("_mine", "_other").alias("_j"), *BLOCK_COLUMNS)
        .repartition("signature", "_i", "_j")
        .sortWithinPartitions("signature", "_i", "_j")
        .mapInPandas(_compare_blocks, "a bigint, b bigint")
    )
    more = _verified(durable(compared.distinct()), rows, classes)
    if not more.isEmpty():
        roots = component_labels(links.unionByName(more), "a", "b").toDF("set_id", "root")

    # The least key of each component, for the sets that have a link at all.
    labelled = roots.join(classes, "set_id")
    least = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = labelled.join(least, "root").select("set_id", "component_id")
    copies = classes.join(linked, "set_id", "left").select("set_id", F.coalesce("component_id", "least").alias("component_id"))
    empty = described.where("n_shingles = 0 or _key is null").withColumn("component_id", F.col("_key"))
    found = described.where("n_shingles > 0 and _key is not null").join(copies, "set_id")
    return found.unionByName(empty).select(F.col("_key").alias(key), "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id, with its columns unchanged.

    Documents without words are no duplicates of each other and stay.
    """
    dropped = similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(durable(dropped), "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and the least id of its group of near duplicates."""
    return similar_documents(read_table(spark, root, "documents"))
