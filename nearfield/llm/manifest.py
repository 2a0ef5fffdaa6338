"""Merkle manifest of a document table, with a proof for every document.

The manifest's root commits to every value of every document. A document's proof
holds the digests beside its path to the root, so anyone who has the root can
check one document without the others.

Documents are leaves, ordered by key within their group (say, the source). Every
``ARITY`` neighbours have one parent, up to a root of each group, and the group
roots form a tree in the same way.

A tree is worked on by time-forward processing: nodes are numbered so that
parents follow their children. A priority queue ordered by number holds the
digests sent to nodes that are still to come, and each node takes its children's
digests from its head. A second sweep in reverse order sends every node's proof
to its children, which put their siblings before it. Spark splits a tree into
blocks of neighbours, whose queues are small; it passes the blocks' roots up as the
leaves of the next tree, and later the proofs down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from nearfield.operators.ranking import place_in_group

ARITY = 3
BLOCK_LEVELS = 9  # levels of a tree that one task handles at a time

# A proof is a linked list from a leaf to the root: (digests before the node, those after it, rest).
Proof = tuple


def digest_of(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_levels(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


def sweep_up(leaves: Sequence[str], levels: int) -> list[list[str]]:
    """Digests of every level of a tree, leaves first.

    The queue holds (number of the parent, number of the child, digest).
    """
    tree = [list(leaves)]
    starts, size = [0], len(leaves)
    for _ in range(levels):
        starts.append(starts[-1] + size)
        size = -(-size // ARITY)
    queue: list[tuple[int, int, str]] = []

    def send(level: int, place: int, digest: str) -> None:
        if level < levels:
            heappush(queue, (starts[level + 1] + place // ARITY, starts[level] + place, digest))

    for place, digest in enumerate(leaves):
        send(0, place, digest)
    level = 1
    while queue:
        node, children = queue[0][0], []
        while queue and queue[0][0] == node:
            children.append(heappop(queue)[2])
        if level < levels and node >= starts[level + 1]:
            level += 1
        if len(tree) == level:
            tree.append([])
        tree[level].append(digest_of(children))
        send(level, node - starts[level], tree[level][-1])
    return tree


def sweep_down(tree: list[list[str]], rest: Proof | None) -> list[Proof | None]:
    """Proof of every leaf, given that of the tree's root."""
    proofs = [rest]
    for level in reversed(tree[:-1]):
        below = []
        for place in range(len(level)):
            first = place - place % ARITY
            below.append((level[first:place], level[place + 1 : first + ARITY], proofs[place // ARITY]))
        proofs = below
    return proofs


def steps_of(proof: Proof | None) -> Iterator[tuple[str, str]]:
    """(digests before, digests after) at each level from a leaf up."""
    while proof is not None:
        before, after, proof = proof
        yield "".join(before), "".join(after)


def fold(leaf: str, steps: Sequence[tuple[str, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in steps:
        leaf = digest_of((before, leaf, after))
    return leaf


def _store(proof: Proof | None) -> list[str]:
    return [f"{before}|{after}" for before, after in steps_of(proof)]


def _load(steps: Sequence[str]) -> Proof | None:
    proof = None
    for step in reversed(list(steps)):
        before, after = step.split("|")
        proof = ([before], [after], proof)
    return proof


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of all values in order: ``-`` for a null, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def _levels_of(size: int) -> int:
    """Levels of a block's tree in a group of ``size`` nodes."""
    return min(BLOCK_LEVELS, tree_levels(size))


def _in_blocks(nodes: DataFrame) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY**BLOCK_LEVELS)).groupBy("group", "block")


def _block_roots(nodes: DataFrame) -> DataFrame:
    def top(frame: pd.DataFrame) -> pd.DataFrame:
        frame, size = frame.sort_values("place"), int(frame["size"].iloc[0])
        root = sweep_up([bytes(d).hex() for d in frame["digest"]], _levels_of(size))[-1][0]
        place, blocks = int(frame["block"].iloc[0]), -(-size // ARITY**BLOCK_LEVELS)
        return pd.DataFrame({"group": frame["group"].iloc[:1], "place": place, "size": blocks, "digest": [bytes.fromhex(root)]})

    return _in_blocks(nodes.select("group", "place", "size", "digest")).applyInPandas(top, "group string, place bigint, size bigint, digest binary")


def _with_proofs(nodes: DataFrame, tops: DataFrame, schema: str, emit) -> DataFrame:
    """``emit(rows of a block, their proofs, row of its top)`` for every block; ``tops`` holds the proofs of the blocks' roots."""

    def down(frame: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        tree = sweep_up([bytes(d).hex() for d in frame["digest"]], _levels_of(int(frame["size"].iloc[0])))
        return emit(frame, sweep_down(tree, _load(top["proof"].iloc[0])), top.iloc[0])

    blocks = tops.withColumnRenamed("place", "block")
    return _in_blocks(nodes).cogroup(blocks.groupBy("group", "block")).applyInPandas(down, schema)


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """Nodes to be worked on in blocks, from the leaves to the groups' roots."""
    stages = [leaves]
    while True:
        stages.append(_block_roots(stages[-1]).checkpoint())
        if stages[-1].where("size > 1").isEmpty():
            return stages


_NODE = "group string, place bigint, subroot string, root string, proof array<string>"


def _descend(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Proofs of the roots of the leaves' blocks, given those of the groups' roots."""

    def emit(frame: pd.DataFrame, proofs: list, top: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            {"group": frame["group"], "place": frame["place"], "subroot": top["subroot"], "root": top["root"], "proof": [_store(p) for p in proofs]}
        )

    for nodes in reversed(stages[1:-1]):
        tops = _with_proofs(nodes, tops, _NODE, emit)
    return tops


def audit(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    received: Mapping[str, str] | None = None,
    key: str = "doc_id",
    group: str = "source",
    with_proof: bool = False,
) -> DataFrame:
    """Each document's place in the manifest, and whether what was received of it matches the manifest.

    ``fields`` are the committed columns, in order. ``received`` maps those that
    were received apart to the columns that hold what came; without it, the
    documents themselves are checked. One row for each row: ``key``, ``leaf``,
    ``subroot`` (its group's), ``root``, ``proof_sha256`` (of the proof's digests in
    order), ``folded_root`` (where the received values and the proof lead) and
    ``verified``. ``with_proof`` adds ``proof`` itself: at each level the digests
    before and after the node, parted by ``|``.

    Nulls are values of their own, and so is a null group, which comes first. Rows
    that repeat a key stand side by side, ordered by their digests.
    """
    received = received or {}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("group"),
        F.col(key).alias("key"),
        F.unhex(leaf_digest(fields)).alias("digest"),
        F.unhex(leaf_digest([received.get(f, f) for f in fields])).alias("got"),
    )
    stages = _climb(place_in_group(leaves, "group", ["key", "digest"]))
    subroots = stages[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    above = _climb(place_in_group(subroots, "group", ["name"]))
    root = F.lower(F.hex("digest"))
    tops = above[-1].select("group", "place", F.lit("").alias("subroot"), root.alias("root"), F.array().cast("array<string>").alias("proof"))

    def subroot_rows(frame: pd.DataFrame, proofs: list, top: pd.Series) -> pd.DataFrame:
        digests = [bytes(d).hex() for d in frame["digest"]]
        return pd.DataFrame({"group": frame["name"], "place": 0, "subroot": digests, "root": top["root"], "proof": [_store(p) for p in proofs]})

    tops = _with_proofs(above[0], _descend(above, tops), _NODE, subroot_rows)

    def check(frame: pd.DataFrame, proofs: list, top: pd.Series) -> pd.DataFrame:
        rows = []
        for key_value, leaf, got, proof in zip(frame["key"], frame["digest"], frame["got"], proofs):
            steps = list(steps_of(proof))
            folded = fold(bytes(got).hex(), steps)
            rows.append(
                (key_value, bytes(leaf).hex(), top["subroot"], top["root"], digest_of([b + a for b, a in steps]), folded, folded == top["root"], *([[f"{b}|{a}" for b, a in steps]] if with_proof else []))
            )
        return pd.DataFrame(rows, columns=columns)

    schema = f"key {docs.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    schema += ", proof array<string>" if with_proof else ""
    columns = [c.split()[0] for c in schema.split(", ")]
    return _with_proofs(stages[0], _descend(stages, tops), schema, check).withColumnRenamed("key", key)
