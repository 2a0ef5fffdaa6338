"""Removing test questions from training text.

The test items form a BM25 inverted index, and every passage of every document
is a query. An item can only reach the threshold if the passage holds enough of
its rarest words, so only these have postings. They give the candidates, which
are then scored with all their words: everything above the threshold is found.
A retrieved item counts as leaked if the passage also repeats the words of its
question and of its answer. Items are grouped by length, and each group is
looked for in passages of its own size.

Scores are relative to what the item scores against itself. One threshold thus
serves short and long items.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm.words import text_chunks
from nearfield.operators.spatial import durable
from nearfield.sources.tables import read_table

K1, B = 1.2, 0.75
THRESHOLD = 0.5  # least score of a passage, as a share of the item's own
QUESTION_OVERLAP = 0.5  # least share of the question's word pairs in the passage
ANSWER_OVERLAP = 0.5  # least share of the answer's words in the passage
REST = 0.25  # most that the words without postings add to an item's score
SHARD_WORDS = 1_000_000  # items are indexed in shards of about so many words, on which an index's size depends
PASSAGE = 64  # words in half a passage; doubled until an item fits
SLAB = 4_000_000  # postings read at once

TOKEN = re.compile(r"\w+")
ANSWER = re.compile(r"(?s)^(.*\S)\s*(?:\n|(?<=[.!?])\s)\s*(\S.*?)\s*$")


def split_item(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and of its answer: its last line or sentence."""
    m = ANSWER.match(text)
    question, answer = m.groups() if m else (text, "")
    return TOKEN.findall(question.lower()), TOKEN.findall(answer.lower())


@dataclass
class Group:
    """Postings of the items that fit in half a passage of ``half`` words; word ``w`` has those from ``first[w]`` to ``first[w + 1]``."""

    half: int
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray


@dataclass
class Index:
    """One shard of items. Item ``i`` has the words from ``first[i]`` to ``first[i + 1]``, each with its share of the item's own score."""

    ids: list
    vocabulary: dict[str, int]
    first: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    rest: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    groups: list[Group]


def build_index(items: list[tuple], idf: dict[str, float], mean_length: float) -> Index:
    """Index (id, text) pairs with word weights that hold for all shards."""
    vocabulary: dict[str, int] = {}
    questions, answers, words, weights, posted, rest, halves = [], [], [], [], [], [], []
    for _, text in items:
        question, answer = split_item(text)
        counts = Counter(question + answer)
        length = len(question) + len(answer)
        for part, into in ((question, questions), (answer, answers)):
            into.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in part], np.int32))
        tf = np.array(list(counts.values()), float)
        rarity = np.array([idf[w] for w in counts])
        weight = rarity * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean_length))
        weight /= max(weight.sum(), 1e-9)
        order = np.argsort(-rarity, kind="stable")
        left = 1 - np.cumsum(weight[order])
        n = int(np.argmax(left <= REST)) + 1
        words.append(np.array([vocabulary[w] for w in counts], np.int32)[order])
        weights.append(weight[order].astype(np.float32))
        posted.append(np.arange(len(order)) < n)
        rest.append(left[n - 1])
        halves.append(PASSAGE << max(0, (-(-length // PASSAGE) - 1).bit_length()))
    sizes = np.array([len(w) for w in words])
    all_words, all_weights = np.concatenate(words), np.concatenate(weights)
    owner, half_of = np.repeat(np.arange(len(items)), sizes), np.repeat(halves, sizes)
    groups = []
    for half in sorted(set(halves)):
        mine = np.flatnonzero(np.concatenate(posted) & (half_of == half))
        mine = mine[np.argsort(all_words[mine], kind="stable")]
        first = np.searchsorted(all_words[mine], np.arange(len(vocabulary) + 1))
        groups.append(Group(half, first, owner[mine].astype(np.int32), all_weights[mine]))
    return Index([i for i, _ in items], vocabulary, np.r_[0, np.cumsum(sizes)], all_words, all_weights, np.array(rest), questions, answers, groups)


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``size`` of them."""
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def _retrieve(index: Index, group: Group, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(passage, item, score) from THRESHOLD on; ``keys`` are the sorted passage * vocabulary + word."""
    passage, word = np.divmod(keys, len(index.vocabulary))
    size = group.first[word + 1] - group.first[word]
    total = np.cumsum(size)
    starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    slab = (total[starts] - size[starts]) // SLAB
    cuts = np.r_[starts[np.flatnonzero(np.r_[True, slab[1:] != slab[:-1]])], len(keys)]
    n = len(index.ids)
    for a, b in zip(cuts, cuts[1:]):
        at = _ranges(group.first[word[a:b]], size[a:b])
        pairs = np.repeat(passage[a:b] - passage[a], size[a:b]) * n + group.items[at]
        cells = int(passage[b - 1] - passage[a] + 1) * n
        if cells <= 4 * len(pairs):
            sums = np.bincount(pairs, group.weights[at], cells)
            pairs = np.flatnonzero(sums)
            sums = sums[pairs]
        else:
            pairs, same = np.unique(pairs, return_inverse=True)
            sums = np.bincount(same, group.weights[at], len(pairs))
        pairs = pairs[sums + index.rest[pairs % n] >= THRESHOLD - 1e-5]
        if not len(pairs):
            continue
        where, item = pairs // n + passage[a], pairs % n
        length = index.first[item + 1] - index.first[item]
        at = _ranges(index.first[item], length)
        wanted = np.repeat(where, length) * len(index.vocabulary) + index.words[at]
        held = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
        score = np.add.reduceat(index.weights[at] * held, np.cumsum(length) - length)
        good = score >= THRESHOLD
        yield where[good], item[good], score[good]


def search(index: Index, texts: list[str]) -> Iterator[tuple[int, int, int, float, float, float]]:
    """(text, first word, item, score, question overlap, answer overlap) of every leak.

    Passages are two consecutive halves, so any item lies whole in one of them.
    """
    tokens = [TOKEN.findall(t.lower()) for t in texts]
    sizes = np.array([len(t) for t in tokens], np.int64)
    unknown = len(index.vocabulary)
    look = index.vocabulary.get
    ids = np.fromiter((look(w, unknown) for ws in tokens for w in ws), np.int64, sizes.sum())
    begins = np.cumsum(sizes) - sizes
    known = np.flatnonzero(ids < unknown)
    text_of = np.repeat(np.arange(len(texts)), sizes)[known]
    for group in index.groups:
        halves = np.maximum(1, -(-sizes // group.half))
        first_half = np.cumsum(halves) - halves
        half = first_half[text_of] + (known - begins[text_of]) // group.half
        # A passage is named by its first half; the last half of a text starts none unless it is alone.
        later = half != first_half[text_of]
        keys = np.unique(np.concatenate([half * unknown + ids[known], ((half - 1) * unknown + ids[known])[later]]))
        if not len(keys):
            return
        owner = np.repeat(np.arange(len(texts)), halves)
        for found in _retrieve(index, group, keys):
            for passage, item, score in zip(*(x.tolist() for x in found)):
                text = int(owner[passage])
                begin = int(passage - first_half[text]) * group.half
                words = ids[begins[text] + begin : begins[text] + min(begin + 2 * group.half, sizes[text])].tolist()
                seen, q, a = set(words), index.questions[item].tolist(), set(index.answers[item].tolist())
                pairs = set(zip(q, q[1:])) or set(q)
                question = len(pairs & (seen | set(zip(words, words[1:])))) / max(1, len(pairs))
                answer = len(a & seen) / len(a) if a else 1.0
                if question >= QUESTION_OVERLAP and answer >= ANSWER_OVERLAP:
                    yield text, begin, item, score, question, answer


def item_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)(\w+)"))


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Leaked items per document: (``key``, ``item_id``, ``first_word``, ``score``, and the two overlaps).

    One row for each document, item and passage. ``items`` has ``item_id`` and
    ``text``; items without a word are never found. Documents with a null or
    empty text have no passage. The word statistics are computed over all
    items by Spark. Items are then indexed in shards of bounded size, and the
    documents are searched once for each shard.
    """
    spark = docs.sparkSession
    items = durable(items.where(F.size(item_words(F.col("text"))) > 0).select("item_id", "text"))
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, first_word bigint, score double, question_overlap double, answer_overlap double"
    size = items.agg(F.sum(F.size(item_words(F.col("text")))), F.count(F.lit(1))).first()
    result = spark.createDataFrame([], schema)
    shards = -(-(size[0] or 0) // SHARD_WORDS)
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        rows = [tuple(r) for r in part.orderBy("item_id", "text").collect()]
        if rows:
            result = result.unionByName(_search_shard(docs, items, part, rows, size[1], key, text, schema))
    return result


def _search_shard(docs, items, part, rows, n_items, key, text, schema) -> DataFrame:
    words = items.select(F.explode(F.array_distinct(item_words(F.col("text")))).alias("word")).groupBy("word").count()
    mine = part.select(F.explode(item_words(F.col("text"))).alias("word")).distinct()
    idf = {w: float(np.log(1 + (n_items - n + 0.5) / (n + 0.5))) for w, n in words.join(mine, "word", "left_semi").collect()}
    mean_length = items.agg(F.avg(F.size(item_words(F.col("text"))))).first()[0]
    for _, item in rows:
        for w in sum(split_item(item), []):
            idf.setdefault(w, float(np.log(1 + (n_items - 0.5) / 1.5)))  # split otherwise by the JVM's patterns
    index = docs.sparkSession.sparkContext.broadcast(build_index(rows, idf, mean_length))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t or "" for t in frame["_text"]]
            found = [(a + t, *leak) for a, b in text_chunks(texts) for t, *leak in search(index.value, texts[a:b])]
            yield pd.DataFrame(
                [(frame["_key"].iloc[t], index.value.ids[i], begin, s, q, a) for t, begin, i, s, q, a in found],
                columns=[c.split()[0].strip("`") for c in schema.split(", ")],
            )

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInPandas(batches, schema)


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item leaks, with their columns unchanged."""
    leaks = find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(durable(leaks), "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats benchmark items, with each item's best passage and its scores."""
    leaks = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap", (-F.col("first_word")).alias("before")))
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best.alias("_b"))
        .select("doc_id", "item_id", (-F.col("_b.before")).alias("first_word"), "_b.score", "_b.question_overlap", "_b.answer_overlap")
    )
