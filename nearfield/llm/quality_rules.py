"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so that a new policy (a versioned set of rules
that reject) or an ablation (what would one rule alone change?) is a bitwise
test over stored integers and never reads the texts again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm.words import WORD
from nearfield.sources.tables import read_table

WINDOW = 5  # words in a window that counts as repeated
SYMBOLS = "#*$%&|<>"

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, n_upper_words bigint"
)

# Each rule fails a document when its condition holds. The position in this
# list is the rule's bit in the ledger, so new rules go at the end.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    ("duplicate_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
    ("shouting", "n_words >= 10 and 2 * n_upper_words > n_words"),
    ("word_length", "n_words >= 10 and (word_chars < 2 * n_words or word_chars > 20 * n_words)"),
)


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules; a document that fails any of them is rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [n for n, _ in RULES]
        return sum(1 << names.index(r) for r in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(n for n, _ in RULES))


def _repeated_words(words: list[str]) -> int:
    """Words covered by windows that occur twice or more, the first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        sum(1 for w in words if len(w) > 1 and w.isupper()),
    )


def _measure_batch(texts: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in MEASURES.split(", ")]
    return pd.DataFrame([measure_text(t) for t in texts], columns=names)


def _measures(text: str) -> Column:
    return F.pandas_udf(_measure_batch, MEASURES)(F.col(text))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its columns but the text, the measurements and ``failed_bits``.

    A null or empty text has no words and fails ``too_few_words``. Repeated
    rows are judged one by one. Columns of ``docs`` that share a name with a
    measurement are replaced by the measurement.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]
    keep = [c for c in docs.columns if c != text and c not in (*names, "failed_bits")]
    measured = docs.select(*keep, _measures(text).alias("_m")).select(*keep, "_m.*")
    bits = sum(
        (F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, (_, condition) in enumerate(RULES)),
        F.lit(0).cast("bigint"),
    )
    return measured.withColumn("failed_bits", bits)


def passes(policy: Policy, bits: str = "failed_bits") -> Column:
    """Column: does a document with these failure bits pass the policy?"""
    return F.col(bits).bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents it fails, and those only it rejects.

    The ledger is first counted per distinct bit pattern (at most two to the
    number of rules), so only those few counts are combined per rule.
    """
    patterns = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    bit_of = {n: 1 << i for i, (n, _) in enumerate(RULES)}
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bit_of[r]).cast("bigint").alias("bit")) for r in policy.rules)))
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.withColumn("r", rules)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(fails, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only_this"),
        )
    )


def keep_good(docs: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The documents that pass a policy, with their columns unchanged."""
    names = [part.split()[0] for part in MEASURES.split(", ")]
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), _measures(text).alias("_m"))
    rejected = [F.expr(condition) for name, condition in RULES if name in policy.rules]
    failed = F.lit(False)
    for condition in rejected:
        failed = failed | condition
    return row.select("_row", *(F.col(f"_m.{n}").alias(n) for n in names)).where(~failed).select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule measurements, whether the base rules reject it and whether it is kept."""
    ledger = rule_ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        passes(STANDARD).alias("kept"),
        "failed_bits",
    )
