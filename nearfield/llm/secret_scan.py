"""Secret scanning over content-addressed versions.

Every version of a file is addressed by the SHA-256 of its content. A ledger
records which (content, rule version) pairs have been scanned and what was
found, so a run scans each distinct content once and skips what earlier runs
scanned with the same rules. Findings are then joined back to every path and
version that holds the content.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.sources.tables import read_table

RULES_VERSION = 2

# Kinds in the order in which equal starts are listed. Each has a pattern, the
# group whose length counts and the least length of that group.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
    ("private_key", re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:[^-]|-(?!----))++-----END (?:[A-Z]+ )*PRIVATE KEY-----"), 0, 1),
    ("jwt", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 1),
    ("service_token", re.compile(r"(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}|glpat-[A-Za-z0-9_-]{20,})"), 0, 1),
    ("url_login", re.compile(r"://[^\s/:@]++:[^\s/:@]{3,}+@[A-Za-z0-9.-]+"), 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")
# An assignment can match only where one of these stands, in either case.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")

FINDINGS = "n_assign bigint, n_access bigint, n_hex bigint, base_spans string, spans string"


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, kind order, kind:start:end) of every secret in a text, in code points, in order."""
    found = []
    lowered = text.lower()
    for order, (kind, pattern, group, least) in enumerate(RULES):
        if kind == "assign" and not any(w in lowered for w in ASSIGN_WORDS):
            continue
        for m in pattern.finditer(text):
            if len(m.group(group)) >= least:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return sorted(found)


def _scan_batch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = find_secrets(text)
        base = [(order, span) for _, order, span in found if RULES[order][0] in BASE_KINDS]
        counts = [sum(1 for order, _ in base if order == k) for k in range(len(BASE_KINDS))]
        rows.append((*counts, ",".join(s for _, s in base), ",".join(s for _, _, s in found)))
    return pd.DataFrame(rows, columns=[part.split()[0] for part in FINDINGS.split(", ")])


def blob_id(text: str = "text") -> Column:
    """Column: the content address of a text; a null text has that of an empty one."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text") -> DataFrame:
    """New ledger rows: every content not yet scanned with the current rules.

    ``ledger`` holds the rows that earlier runs returned (``blob_id``,
    ``rules_version`` and the findings), or is None on the first run. Copies
    of a content are merged before the shuffle, so a content with very many
    paths costs one row per task.
    """
    blobs = versions.select(blob_id(text).alias("blob_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    if ledger is not None:
        done = ledger.where(F.col("rules_version") == RULES_VERSION).select("blob_id")
        blobs = blobs.join(done, "blob_id", "left_anti")
    distinct = blobs.groupBy("blob_id").agg(F.first("_text").alias("_text"))
    return distinct.select("blob_id", F.lit(RULES_VERSION).alias("rules_version"), F.pandas_udf(_scan_batch, FINDINGS)("_text").alias("_f")).select(
        "blob_id", "rules_version", "_f.*"
    )


def findings_by_path(versions: DataFrame, ledger: DataFrame, text: str = "text") -> DataFrame:
    """Every version with the findings of its content; a version without secrets has none.

    Columns of ``versions`` named like a finding are replaced.
    """
    names = [part.split()[0] for part in FINDINGS.split(", ")]
    keep = [c for c in versions.columns if c not in (text, "blob_id", *names)]
    found = ledger.where((F.col("rules_version") == RULES_VERSION) & (F.col("spans") != "")).select("blob_id", *names)
    found = found.dropDuplicates(["blob_id"])  # two runs at once may both have scanned a content
    joined = versions.select(*keep, blob_id(text).alias("blob_id")).join(found, "blob_id", "left")
    filled = [F.coalesce(F.col(n), F.lit(0 if n.startswith("n_") else "")).alias(n) for n in names]
    return joined.select(*keep, "blob_id", *filled)


def update_ledger(versions: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Scan what the ledger stored at ``path`` doesn't cover yet, add it there, and return the whole ledger."""
    spark = versions.sparkSession
    stored = spark.read.schema(f"blob_id string, rules_version int, {FINDINGS}")
    try:
        ledger = stored.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan_unseen(versions, ledger, text).write.mode("append").parquet(path)
    return stored.parquet(path)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and digest of the base kinds, and all spans.

    The ledger lies in the session's shared folder, so a later run scans only
    contents that no earlier one has seen.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = findings_by_path(docs, update_ledger(docs, f"{shared.rstrip('/')}/secret-ledger"))
    return found.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"),
        "spans",
        "blob_id",
    )
