"""Language identification by interpolated Kneser-Ney models over characters.

Every language gets a model of its character n-grams. A text belongs to the
language whose model encodes it in the fewest bits a character, and a calibrated
score tells how often such a decision is right.

Letters fall into ``CLASSES`` classes: a to z, a space for any run of other
characters, and hashed classes for all further letters. So there are at most
``CLASSES ** ORDER`` different n-grams (5.3 million), however large the corpus is.
Spark counts those of all labelled texts. The models are fitted from the counts,
which the bound keeps small enough for one machine, and kept as a sorted array of
n-gram hashes beside one row of log-probabilities for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm.words import text_chunks
from nearfield.sources.tables import read_table

ORDER = 4
CLASSES = 48
PIECE = 1 << 20  # characters handled at a time
MIN_SCORE = 0.5  # decisions that are right less often are rejected
UNUSUAL = 0.001  # share of rightly named texts that may cost more bits than a text still accepted
BITS_STEP = 1 / 256  # resolution of the calibration, in bits a character
MAX_BITS = 16
UNDETERMINED = "und"


def letter_classes() -> np.ndarray:
    """Class of every code point: 0 for all but letters; upper case counts as lower case."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + (low * 2654435761 >> 12) % (CLASSES - 27)
    return table


def read_letters(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(classes, text) of the letters of several texts in a row, with ORDER - 1 spaces before each text.

    Any run of other characters is one space. A text without letters leaves nothing.
    """
    classes, sizes = [], []
    for text in texts:
        own, last = [np.zeros(ORDER - 1, np.uint8)], 0
        for at in range(0, len(text), PIECE):
            piece = table[np.frombuffer(text[at : at + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)]
            own.append(piece[(piece > 0) | (np.r_[np.uint8(last), piece[:-1]] > 0)])
            last = piece[-1]
        letters = np.concatenate(own)
        classes.append(letters if letters.any() else letters[:0])
        sizes.append(len(classes[-1]))
    return np.concatenate([np.empty(0, np.uint8), *classes]), np.repeat(np.arange(len(texts), dtype=np.int32), sizes)


def gram_hashes(classes: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hash of the ORDER classes up to each letter, text), a piece at a time."""
    for at in range(0, len(classes) - ORDER + 1, PIECE):
        stop = min(len(classes), at + PIECE + ORDER - 1)
        grams = np.zeros(stop - at - ORDER + 1, np.int32)
        for i in range(ORDER):
            grams *= CLASSES
            grams += classes[at + i : stop - ORDER + 1 + i]
        text = owner[at + ORDER - 1 : stop]
        inside = owner[at : stop - ORDER + 1] == text
        yield grams[inside], text[inside]


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return once / (once + 2 * twice) if once and twice else 0.5


@dataclass
class Models:
    """Sorted n-gram hashes and, for each, log2 of its probability in every language.

    ``tables[k]`` holds the n-grams of k + 1 classes; ``spare[k]`` what a context
    of k + 1 classes leaves for shorter n-grams.
    """

    languages: list[str]
    hashes: list[np.ndarray]
    tables: list[np.ndarray]
    spare: list[np.ndarray]

    def arrays(self) -> tuple:
        """The arguments that make these models, for broadcasts."""
        return self.languages, self.hashes, self.tables, self.spare

    def _find(self, k: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes[k], grams), len(self.hashes[k]) - 1)
        return at, self.hashes[k][at] == grams

    def log2(self, grams: np.ndarray, k: int = ORDER - 1) -> np.ndarray:
        """Log-probability of the last class of each n-gram of k + 1 classes after the others, by language."""
        if k < 0:
            return np.full((len(grams), len(self.languages)), -np.log2(CLASSES), np.float32)
        at, known = self._find(k, grams)
        out = self.tables[k][at]
        new = np.flatnonzero(~known)
        if len(new):
            out[new] = self.log2(grams[new] % CLASSES**k, k - 1)
            if k:
                at, known = self._find(k - 1, grams[new] // CLASSES)
                out[new[known]] += self.spare[k - 1][at[known]]
        return out


def fit_models(languages: list[str], grams: np.ndarray, counts: np.ndarray) -> Models:
    """Interpolated Kneser-Ney models from sorted n-gram hashes and their counts, one column for each language."""
    levels = [(grams, counts)]
    for k in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each different class found before it.
        endings = levels[0][0] % CLASSES**k
        # Also those that only stand at the start of a text, and every single class.
        short = np.union1d(endings, levels[0][0] // CLASSES if k > 1 else np.arange(CLASSES, dtype=np.int32))
        kinds = np.zeros((len(short), len(languages)), np.int64)
        np.add.at(kinds, np.searchsorted(short, endings), levels[0][1] > 0)
        levels.insert(0, (short, kinds))
    models = Models(languages, [], [], [])
    for k, (hashes, seen) in enumerate(levels):
        context, inverse = np.unique(hashes // CLASSES, return_inverse=True)
        total, kinds = np.zeros((2, len(context), len(languages)))
        np.add.at(total, inverse, seen)
        np.add.at(kinds, inverse, seen > 0)
        discount = np.array([_discount(column) for column in seen.T])
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        shorter = np.exp2(models.log2(hashes % CLASSES**k, k - 1).astype(float))
        own = np.maximum(seen - discount, 0) / np.maximum(total, 1)[inverse]
        if k:  # contexts are themselves n-grams of the level below
            spare = np.zeros(models.tables[k - 1].shape, np.float32)
            spare[np.searchsorted(models.hashes[k - 1], context)] = np.log2(left)
            models.spare.append(spare)
        models.hashes.append(hashes)
        models.tables.append(np.log2(own + left[inverse] * shorter).astype(np.float32))
    return models


def cross_entropies(texts: list[str], models: Models, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bits a letter in every language, letters) of each text."""
    bits = np.zeros((len(texts), len(models.languages)))
    size = np.zeros(len(texts), np.int64)
    for grams, owner in gram_hashes(*read_letters(texts, table)):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        bits[owner[first]] -= np.add.reduceat(models.log2(grams), first, axis=0, dtype=float)
        size += np.bincount(owner, minlength=len(texts))
    return bits / np.maximum(size, 1)[:, None], size


def _decide(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(best language, its bits, bits that the next one needs more)."""
    best = bits.argmin(1)
    low = bits[np.arange(len(bits)), best]
    if bits.shape[1] == 1:
        return best, low, np.full(len(bits), float(MAX_BITS))
    return best, low, np.partition(bits, 1, axis=1)[:, 1] - low


def rising_shares(right: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Share of right decisions in every bin, smoothed and made to rise with the bins (isotonic regression)."""
    blocks: list[list[float]] = []
    for r, n in zip(right, total):
        if n:
            blocks.append([float(r), float(n), 1])
        elif blocks:
            blocks[-1][2] += 1
        else:
            blocks.append([0.0, 0.0, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(width), (r + 1) / (n + 2)) for r, n, width in blocks])


def _chunks(frame: pd.DataFrame) -> Iterator[tuple[slice, list[str]]]:
    texts = ["" if t is None else t for t in frame["_text"]]
    for a, b in text_chunks(texts):
        yield slice(a, b), texts[a:b]


def identify(
    docs: DataFrame,
    learn: Column,
    calibrate: Column,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Language of every text, learned from the rows with a language for which ``learn`` holds.

    Those of them for which ``calibrate`` holds too first serve to test models
    of the others, which gives the scores their meaning; the final models
    use all. One row for each row: ``key``, ``lang_pred``, ``score`` (how often
    decisions this clear are right), ``rejected`` (the score is below
    ``MIN_SCORE``, or the text is unlike the language's other texts) and
    ``bits`` (a letter). A text that is null or has no letter gets ``und`` with
    score 0, as do all if there is nothing to learn from.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    learned = F.coalesce(learn, F.lit(False)) & F.col(language).isNotNull()
    rows = docs.select(
        F.col(key).alias("_key"), F.col(text).alias("_text"), F.when(learned, F.col(language)).alias("_lang"), F.coalesce(calibrate, F.lit(False)).alias("_test")
    )
    table = spark.sparkContext.broadcast(letter_classes())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (lang, test), part in frame.groupby(["_lang", "_test"]):
                for _, texts in _chunks(part):
                    for letters, _ in gram_hashes(*read_letters(texts, table.value)):
                        grams, n = np.unique(letters, return_counts=True)
                        yield pd.DataFrame({"lang": lang, "gram": grams, "n": n, "tested": n * bool(test)})

    labelled = rows.where(F.col("_lang").isNotNull())
    counted = labelled.mapInPandas(count, "lang string, gram int, n bigint, tested bigint").groupBy("lang", "gram")
    counts = counted.agg(F.sum("n").alias("n"), F.sum("tested").alias("tested")).toPandas()  # at most CLASSES ** ORDER for each language
    if counts.empty:
        return docs.select(F.col(key), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"), F.lit(None).cast("double").alias("bits"))
    languages = sorted(counts["lang"].unique())
    grams, at = np.unique(counts["gram"].to_numpy(), return_inverse=True)
    which = np.searchsorted(languages, counts["lang"].to_numpy(dtype=object)) if len(languages) > 1 else np.zeros(len(counts), int)
    every, tested = np.zeros((2, len(grams), len(languages)), np.int64)
    every[at, which], tested[at, which] = counts["n"], counts["tested"]

    trial = spark.sparkContext.broadcast(fit_models(languages, grams, every - tested).arrays())

    def test(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows_, texts in _chunks(frame):
                bits, size = cross_entropies(texts, Models(*trial.value), table.value)
                best, low, gap = _decide(bits)
                out = pd.DataFrame({"lang": best, "gap": gap, "low": low, "right": np.array(languages, object)[best] == frame["_lang"].iloc[rows_].to_numpy()})
                out["gap"], out["low"] = ((out[c].clip(upper=MAX_BITS) / BITS_STEP).astype("int32") for c in ("gap", "low"))
                yield out[size > 0]

    results = labelled.where("_test").mapInPandas(test, "lang int, gap int, low int, right boolean")
    # One row for each language and step of bits at most: a bounded table.
    bins = results.unpivot(["lang", "right"], ["gap", "low"], "kind", "bin").groupBy("lang", "kind", "bin").agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("right")).toPandas()
    steps = int(MAX_BITS / BITS_STEP) + 1
    gaps, lows = bins[bins["kind"] == "gap"], bins[bins["kind"] == "low"]
    total, right = (np.bincount(gaps["bin"], gaps[c], steps) for c in ("n", "right"))
    share = rising_shares(right, total)
    limit = np.full(len(languages), float(MAX_BITS))
    for lang, part in lows.groupby("lang"):
        named = np.cumsum(np.bincount(part["bin"], part["right"], steps))
        limit[lang] = (np.searchsorted(named, (1 - UNUSUAL) * named[-1]) + 1) * BITS_STEP * 1.1
    final = spark.sparkContext.broadcast(fit_models(languages, grams, every).arrays())

    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows_, texts in _chunks(frame):
                bits, size = cross_entropies(texts, Models(*final.value), table.value)
                best, low, gap = _decide(bits)
                some = size > 0
                score = np.where(some, share[(np.minimum(gap, MAX_BITS) / BITS_STEP).astype(int)], 0.0)
                yield pd.DataFrame(
                    {
                        "_key": frame["_key"].iloc[rows_],
                        "lang_pred": np.where(some, np.array(languages, object)[best], UNDETERMINED),
                        "score": score,
                        "rejected": (score < MIN_SCORE) | (low > limit[best]),
                        "bits": np.where(some, low, np.nan),
                    }
                )

    named = rows.select("_key", "_text").mapInPandas(name, f"_key {kind}, lang_pred string, score double, rejected boolean, bits double")
    return named.withColumnRenamed("_key", key)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out to measure accuracy."""
    docs = read_table(spark, root, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    named = identify(docs.select("doc_id", "text", "lang"), learn=fold != 2, calibrate=fold == 3)
    return named.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score", "rejected", "bits")
