"""Graph algorithms as iterated DataFrame joins: connected components and weighted PageRank.

Each iteration is a join and an aggregate; lineage is cut with ``checkpoint()`` into the session's
checkpoint folder, so a lost executor recomputes at most one step and plans stay short. How tables are
joined is left to adaptive execution, which sees their sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the smallest node around it."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.select("src", F.least("src", "least").alias("least"))
    return both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them. Links point downwards."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    moved = links.join(least, "src").where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that has an edge to another one; the component is its smallest node.

    Alternates large-star and small-star steps until the links no longer change. Both keep the
    components and turn them into stars around their smallest nodes, in about the squared logarithm of
    the longest chain's length; the loop has no limit of its own and never returns unfinished labels.
    """
    a, b = F.col(src), F.col(dst)
    links = edges.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("dst", "src"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        before = state
        links = _small_star(_large_star(links)).checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame, node: str = "node", src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component, size)`` of every vertex: its component is its smallest member."""
    nodes = vertices.select(F.col(node).alias("node")).where(F.col("node").isNotNull()).distinct()
    labels = nodes.join(component_roots(edges, src, dst), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight", damping: float = 0.85, tol: float = 1e-12, check_every: int = 10) -> DataFrame:
    """``(node, score)`` of weighted PageRank on an undirected graph given as one row per edge.

    score_i = (1 - d) / N + d * sum_j score_j * w_ij / W_j with W_j the weight at node j. Power
    iteration from the uniform vector; every ``check_every`` steps the scores are checkpointed and the
    largest change tested against ``tol``. Each step shrinks the error by ``damping`` at least, so
    log(tol) / log(damping) steps always reach it: the result is finished in either case. Every node
    has an edge, so each step is one join of the edge table with the scores and one aggregate.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")).where(
        F.col("src") != F.col("dst")
    )
    directed = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    totals = directed.groupBy("src").agg(F.sum("w").alias("total"))
    moves = directed.join(totals, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("p")).checkpoint(eager=True)
    nodes = moves.select(F.col("src").alias("node")).distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    base = (1.0 - damping) / n
    scores = nodes.select("node", F.lit(1.0 / n).alias("score"))
    for _ in range(math.ceil(math.log(tol / 2) / math.log(damping) / check_every)):
        previous = scores
        for _ in range(check_every):
            flow = moves.join(scores.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(F.sum(F.col("p") * F.col("score")).alias("f"))
            scores = flow.select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("f")).alias("score"))
        scores = scores.checkpoint(eager=True)
        delta = scores.alias("s").join(previous.alias("p"), "node").agg(F.max(F.abs(F.col("s.score") - F.col("p.score")))).first()[0]
        if delta is None or delta < tol:
            break
    return scores
