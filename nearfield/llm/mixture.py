"""Mixing sources to target weights by Pareto order sampling.

Sources share the size of the mix by weight, but none may exceed a multiple of
its own size; what a capped source can't take is shared among the others. Each
document is first given the whole copies that its source's ratio allows. The
fraction that remains is its inclusion probability p, and the rest of the
target is filled by Pareto order sampling: documents are ranked by the odds of
a random number divided by the odds of p, and the first ones are taken until
the target is reached. The random numbers are keyed hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nearfield.llm.words import WORD_PATTERN
from nearfield.operators.spatial import durable
from nearfield.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
MAX_COPIES = 3
BINS = 4096  # rank bins per source; only the bin where the target is reached is ordered


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: ``source_size`` and the ``target`` share of all sizes, at most ``max_copies`` times its size.

    ``sizes`` has ``source`` and ``size``. The shares are exact: with sources
    in order of size per weight, those before the first that the common level
    does not fill are capped, and the level is what they leave, by weight.
    The windows below run over one row per source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    caps = total.withColumn("weight", weight.cast("double")).withColumn("cap", F.lit(float(max_copies)) * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = caps.withColumn("level", level)
    fits = F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))
    # levels rise while sources are capped and fall after, so the greatest that fits is the common one
    return levels.withColumn("common", F.coalesce(F.max(fits).over(whole), F.lit(float("inf")))).select(
        "source", "source_size", F.least("cap", F.col("weight") * F.col("common")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 17,
    preference: str | None = None,
) -> DataFrame:
    """Per row of ``docs`` (``key``, ``source``, ``size``): its source's size and target, and ``copies``.

    ``preference`` names an optional column of positive numbers; a document's
    expected copies are its source's ratio times its preference. Documents of
    size 0 are never taken. A null source is a source of its own. Rows that
    repeat a key are separate documents. Each source's taken size differs from
    its target by less than its largest document.
    """
    liking = F.col(preference).cast("double") if preference else F.lit(1.0)
    rows = docs.select(F.col(key).alias("key"), "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), liking.alias("liking"))
    rows = durable(rows)
    targets = durable(source_targets(rows, weights, max_copies))

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    expected = F.least(F.lit(float(max_copies)), ratio * F.coalesce("liking", F.lit(1.0)))
    random = (F.xxhash64(F.lit(seed), "key", "size").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    odds_of = F.col("part") / (1.0 - F.col("part"))
    ranked = (
        _by_source(rows, targets)
        .withColumn("whole", F.floor(expected + 1e-9))
        .withColumn("part", F.greatest(expected - F.col("whole"), F.lit(1e-12)))
        .withColumn("rank", random / (1.0 - random) / odds_of)
        .withColumn("bin", F.floor(F.col("rank") / (1.0 + F.col("rank")) * BINS))
    )
    open_ = (F.col("whole") < max_copies) & (F.col("size") > 0)

    # Size of the whole copies per source and of the candidates per bin: a few thousand rows a source.
    bins = ranked.groupBy("source", "bin").agg(
        F.sum(F.col("whole") * F.col("size")).alias("whole_size"),
        F.sum(F.when(open_, F.col("size")).otherwise(0)).alias("bin_size"),
        F.first("target").alias("target"),
    )
    per_source = Window.partitionBy("source")
    running = per_source.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        bins.withColumn("left", F.col("target") - F.sum("whole_size").over(per_source))
        .withColumn("before", F.coalesce(F.sum("bin_size").over(running), F.lit(0)))
        .where((F.col("before") < F.col("left")) & (F.col("before") + F.col("bin_size") >= F.col("left")))
    )
    # A source whose candidates don't reach its target takes all of them.
    last = filled.groupBy("source").agg(F.min(F.struct("bin", F.col("left") - F.col("before"))).alias("_cut"))
    short = bins.groupBy("source").agg((F.first("target") - F.sum("whole_size") > 0).alias("_wants"))
    cuts = durable(short.join(last, short["source"].eqNullSafe(last["source"]), "left").select(short["source"], "_wants", "_cut.*").toDF("source", "_wants", "_bin", "_room"))

    placed = _by_source(ranked, cuts).withColumn(
        "_place", F.when(~F.col("_wants") | ~open_, 0).when(F.col("_bin").isNull() | (F.col("bin") < F.col("_bin")), 1).when(F.col("bin") == F.col("_bin"), 2).otherwise(0)
    )
    columns = ["key", "source", "size", "source_size", "target"]
    settled = placed.where("_place < 2").select(*columns, (F.col("whole") + F.col("_place")).alias("copies"))
    in_order = Window.partitionBy("source").orderBy("rank", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    taken_before = F.coalesce(F.sum("size").over(in_order), F.lit(0))
    at_edge = placed.where("_place = 2").withColumn("_fits", taken_before + F.col("size") / 2.0 <= F.col("_room"))
    edge = at_edge.select(*columns, (F.col("whole") + F.col("_fits").cast("int")).alias("copies"))
    return settled.unionByName(edge).withColumnRenamed("key", key)


def _by_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join a table with one row per source; it is broadcast when its counted rows are few."""
    small = per_source.withColumnRenamed("source", "_source")
    if small.count() <= 100_000:
        small = F.broadcast(small)
    return rows.join(small, rows["source"].eqNullSafe(small["_source"])).drop("_source")


def word_count(text: str = "text") -> Column:
    """Column: words of a text, 0 for a null one."""
    return F.coalesce(F.size(F.regexp_extract_all(F.col(text), F.lit(f"({WORD_PATTERN})"))), F.lit(0)).cast("bigint")


def take_mixture(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of the mix with their columns and ``copies``, how often each is to be repeated."""
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    mixed = mix_sources(sizes, seed=seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return docs.drop("copies").join(mixed, "doc_id")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"), "copies"
    )
