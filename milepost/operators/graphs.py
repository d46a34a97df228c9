"""PageRank and shortest paths on a directed graph with non-negative integer node IDs.

Edges have the columns `source` and `target`, with at most one row per pair. They are partitioned once and
cached, so each iteration shuffles only one value per node and task.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from milepost.functions.columns import floor_div, union_all
from milepost.storage import materialize

# Number of iterations planned as one query before the result is materialized to truncate the lineage.
ITERATIONS_PER_CHECKPOINT = 7

_POOL_NODE = -1


def weighted_pagerank(
    edges: DataFrame, weight: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` with a fixed number of iterations, starting from uniform scores.

    A node distributes a `damping` fraction of its score over its outgoing edges, in proportion to their
    weights. The rest, or all of it for a dangling node, goes to a teleport pool shared evenly by all nodes.

    The pool is a virtual node in the graph, so each iteration is one join and one sum, with no global
    aggregate to wait for. To be complete when it is distributed, the pool is credited one iteration early
    with the amount that the target of each contribution will pass on to it.
    """
    edges = materialize(edges)
    endpoints = union_all(
        edges.select(col("source").alias("node"), weight),
        edges.select(col("target").alias("node")),
    )
    nodes = materialize(endpoints.groupBy("node").agg(F.sum(weight).alias("outflow")))
    node_count = nodes.count()

    edge_transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source", "target", (damping * col(weight) / col("outflow")).alias("share")
    )
    pool_out_edges = nodes.select(
        lit(_POOL_NODE).alias("source"),
        col("node").alias("target"),
        lit(1 / max(node_count, 1)).alias("share"),
    )
    transitions = union_all(edge_transitions, pool_out_edges)
    teleport_prob = when(isnull("outflow"), 1.0).otherwise(1 - damping)
    pool_in_edges = (
        transitions.join(nodes.withColumnRenamed("node", "target"), "target")
        .groupBy("source")
        .agg(
            lit(_POOL_NODE).alias("target"),
            F.sum(col("share") * teleport_prob).alias("share"),
        )
    )

    with _cache_by_source(union_all(transitions, pool_in_edges)) as links:
        # Initialize uniform scores by distributing a pool score of 1.
        scores = links.filter(col("source") == _POOL_NODE).selectExpr(
            "target AS source", "share AS score"
        )
        for iteration in range(1, iterations + 1):
            contributions = links.join(scores.hint("shuffle_hash"), "source").groupBy(
                col("target").alias("source")
            )
            scores = contributions.agg(
                F.sum(col("share") * col("score")).alias("score")
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.filter(col("source") != _POOL_NODE).withColumnRenamed(
        "source", "node"
    )


def shortest_paths(edges: DataFrame, cost: str, origins: DataFrame) -> DataFrame:
    """Return the minimum total `cost` and the hop count `legs` for each `node` reachable from `origins`.

    Costs must be non-negative integers. `legs` is the fewest edges among the cheapest paths. Only nodes that
    improved in the previous iteration propagate their distance, and the search runs until none improves.
    """
    nodes = materialize(
        union_all(
            edges.select("target"), origins.selectExpr("node AS target")
        ).distinct()
    )
    # A shortest path has fewer hops than there are nodes, so one integer can encode both its cost and hop count.
    cost_scale = nodes.count() + 1
    encoded_edges = edges.select(
        "source", "target", (col(cost).cast("long") * cost_scale + 1).alias("length")
    )
    # Zero-cost self-loops carry each node's best path forward, avoiding a second join per iteration.
    self_loops = nodes.selectExpr("target AS source", "target", "0L AS length")

    is_self_loop = col("length") == 0
    distance = col("best") + col("length")
    improved = ~F.min(distance).eqNullSafe(F.min(when(is_self_loop, distance)))
    with _cache_by_source(union_all(encoded_edges, self_loops)) as links:
        paths = origins.selectExpr("node AS source", "0L AS best", "true AS improved")
        while not paths.filter("improved").isEmpty():
            for _ in range(ITERATIONS_PER_CHECKPOINT):
                candidates = links.join(paths.hint("shuffle_hash"), "source").filter(
                    is_self_loop | col("improved")
                )
                paths = candidates.groupBy(col("target").alias("source")).agg(
                    F.min(distance).alias("best"), improved.alias("improved")
                )
            paths = materialize(paths)
    legs = (col("best") % cost_scale).cast("int")
    return paths.select(
        col("source").alias("node"),
        floor_div("best", cost_scale).alias(cost),
        legs.alias("legs"),
    )


@contextmanager
def _cache_by_source(edges: DataFrame) -> Iterator[DataFrame]:
    """Cache the edges partitioned by the join key `source`, and unpersist them on exit."""
    cached_edges = materialize(edges).repartition("source").persist()
    try:
        cached_edges.count()
        yield cached_edges
    finally:
        cached_edges.unpersist()
