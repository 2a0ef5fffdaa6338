"""Connected components of the proximity graph with alternating star contractions.

Nodes are customers with at least one pair; edges are the pairs. Label
propagation needs as many rounds as the longest chain of neighbours, which
along a dense street can be hundreds. The large-star / small-star
alternation (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014) converges in O(log^2 n) rounds instead: each round is two
group-bys and two joins over the edge list, and edges always point from a
higher node to a lower one, so at convergence every node points to the
least node of its component.

Edges are checkpointed every round into the session's checkpoint folder,
cutting the lineage so that a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.functions import DEFAULT_RADIUS, cell_index, finite
from nearfield.functions.columns import z_order
from nearfield.operators.spatial import durable, radius_join


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _norm(df: DataFrame, a: str, b: str) -> DataFrame:
    return (
        df.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _norm(both.where(F.col("v") > F.col("u")).join(m, "u").select("v", "m"), "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    # every normalised edge already points from hi to lo: lower neighbours of hi
    m = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    j = edges.join(m, "hi")
    to_min = j.select(F.col("lo").alias("a"), F.col("m").alias("b"))
    self_to_min = j.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _norm(to_min.unionByName(self_to_min), "a", "b")


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def component_labels(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, root) for every node of an undirected edge list; root is the least node.

    Rounds go on until one changes nothing, so no cluster is left unfinished.
    """
    e = _checkpoint(_norm(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")), "a", "b"))
    if e.isEmpty():
        return e.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    while True:
        ls = _checkpoint(_large_star(e))
        ss = _checkpoint(_small_star(ls))
        changed = (
            ss.join(e.withColumn("_old", F.lit(1)), ["hi", "lo"], "full_outer")
            .where(F.col("_old").isNull() | F.col("hi").isNull())
            .limit(1)
            .count()
        )
        e = ss
        if changed == 0:
            break
    roots = e.groupBy("hi").agg(F.min("lo").alias("root")).select(F.col("hi").alias("node"), "root")
    lows = e.select(F.col("lo").alias("node")).distinct().join(
        roots.select(F.col("node").alias("_n")), F.col("node") == F.col("_n"), "left_anti"
    )
    return roots.unionByName(lows.select("node", F.col("node").alias("root")))


def proximity_clusters(pairs: DataFrame, checkpoint_root: str | None = None) -> DataFrame:
    """Per paired customer: its cluster (least ID), cluster size and cluster edge count."""
    spark = pairs.sparkSession
    if checkpoint_root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root)
    labels = component_labels(pairs, "customer_id", "nearby_customer_id")
    sizes = labels.groupBy("root").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    edge_counts = (
        pairs.select(F.col("customer_id").alias("node"))
        .join(labels, "node")
        .groupBy("root")
        .agg(F.count(F.lit(1)).cast("bigint").alias("cluster_pairs"))
    )
    return (
        labels.join(sizes, "root")
        .join(edge_counts, "root")
        .select(
            F.col("node").alias("customer_id"),
            F.col("root").alias("cluster_id"),
            "cluster_size",
            "cluster_pairs",
        )
    )


def point_clusters(points: DataFrame, radius: float = DEFAULT_RADIUS, checkpoint_root: str | None = None) -> DataFrame:
    """``proximity_clusters`` of the points' pairs within ``radius``, without storing the pairs.

    All points of a cell whose diagonal is below ``radius`` are neighbours. So it
    is enough to link cells, and to count the pairs between each two of them.
    """
    spark = points.sparkSession
    if checkpoint_root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root)
    side = radius / 2**0.5 * (1 - 1e-9)

    def cell(x: str, y: str) -> Column:
        return z_order(cell_index(x, side), cell_index(y, side))

    points = durable(points.where(F.col("ID").isNotNull() & finite("east") & finite("north")).select("ID", "east", "north"))
    pairs = radius_join(points, radius=radius)
    links = _checkpoint(pairs.groupBy(cell("x_a", "y_a").alias("a"), cell("x_b", "y_b").alias("b")).agg(F.count(F.lit(1)).alias("n")))
    roots = component_labels(links, "a", "b")
    cells = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(roots, "node", "left")
    cells = _checkpoint(cells.select("node", F.coalesce("root", "node").alias("root")))
    nodes = points.select("ID", cell("east", "north").alias("node")).join(cells, "node")
    sizes = nodes.groupBy("root").agg(F.min("ID").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    counts = links.withColumnRenamed("a", "node").join(cells, "node").groupBy("root").agg(F.sum("n").alias("cluster_pairs"))
    return nodes.join(sizes, "root").join(counts, "root").select(F.col("ID").alias("customer_id"), "cluster_id", "cluster_size", "cluster_pairs")
