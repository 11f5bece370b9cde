"""Iterative graph algorithms on edge tables.

Each step is a partial aggregation followed by a lookup join, so it scales even when one node has a
third of all edges. Only graphs with few nodes are partitioned by node. Intermediate results are
checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from tillroll.plans.lookup import join_dimension
from tillroll.plans.pairs import symmetrize_pairs
from tillroll.plans.sizes import BROADCAST_ROWS, limit
from tillroll.sources.scratch import IterationCheckpointer, materialize

# PageRank iterations per checkpoint. They share one query plan and thus one shuffle of the edges.
_ITERATIONS_PER_WRITE = 7


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Edges must be distinct with ``a < b``. Alternates large-star and small-star steps until every
    component is a star (Kiveris et al., 2014). Even a long path takes only O(log n) iterations.
    """
    checkpointer = IterationCheckpointer("edges")
    edges = checkpointer.store(edges.select("a", "b"))
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    leaves = edges.select(col("b").alias("node"), col("a").alias("component"))
    roots = leaves.select(col("component").alias("node"), "component").distinct()
    return leaves.unionByName(roots)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct undirected edges (``a``, ``b``, ``weight``).

    Returns ``node``, ``neighbours`` (degree), ``strength`` (weighted degree) and ``score``.
    """
    directed_edges = symmetrize_pairs(materialize(edges, "edges"), "node", "target")
    nodes = directed_edges.groupBy("node").agg(
        count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()), "nodes")
    transitions = materialize(
        _compute_transition_weights(directed_edges, nodes), "flows"
    )

    node_count = nodes.count()
    can_broadcast = node_count <= limit(edges.sparkSession, BROADCAST_ROWS)
    if can_broadcast:
        # A node's degree is bounded by the node count, so each target's edges fit in one task.
        # With the scores broadcast, the iterations then need no further shuffle.
        transitions = transitions.repartition("target")

    uniform_score = 1 / max(node_count, 1)
    score = (1 - damping) * uniform_score + damping * F.sum(col("score") * col("share"))
    scores = nodes.select("id", lit(uniform_score).alias("score"))
    checkpointer = IterationCheckpointer("scores")
    for iteration in range(1, iterations + 1):
        if can_broadcast:
            contributions = transitions.join(broadcast(scores), "id")
        else:
            contributions = join_dimension(transitions, scores, ["id"])
        scores = contributions.groupBy("target").agg(score).toDF("id", "score")
        if iteration % _ITERATIONS_PER_WRITE == 0:
            scores = checkpointer.store(scores)
    return nodes.join(scores, "id").drop("id")


def _compute_transition_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge's normalized weight as ``share``, with numeric ``id`` and ``target``."""
    share = (col("weight") / col("strength")).alias("share")
    outgoing = join_dimension(edges, nodes, ["node"]).select(
        "id", col("target").alias("node"), share
    )
    targets = nodes.select("node", col("id").alias("target"))
    return join_dimension(outgoing, targets, ["node"]).drop("node")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("b").agg(F.min("a").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("b", "a")
    joined = join_dimension(edges, min_neighbours, ["a"], "left")
    return joined.select(coalesce("lowest", "a").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _find_min_neighbours(edges), ["b"])
    larger_node = when(col("a") == col("lowest"), col("b")).otherwise(col("a"))
    return joined.select(col("lowest").alias("a"), larger_node.alias("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("is_upper", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return nodes.filter((col("is_upper") == 1) & (col("n") > 1)).isEmpty()
