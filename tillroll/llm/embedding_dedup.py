"""Cluster near-duplicate embeddings using the NN-descent graph edges that meet a cosine threshold.

Identical vectors are collapsed into one node. If a neighbour list is saturated even at its maximum
size, links are counted exactly for that whole component instead of being enumerated. Vectors within
half the threshold angle of the centroid are all linked to each other, so they need no comparison;
the rest are compared in tiles. Large clusters therefore need neither a row per pair nor a large task.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.nn_descent import Search, build_graph
from tillroll.llm.tasks import map_batches
from tillroll.llm.vectors import (
    group_by_dimension,
    is_normalizable,
    map_blocks,
    normalize_vectors,
)
from tillroll.plans.graphs import connected_components
from tillroll.plans.lookup import join_dimension
from tillroll.sources.scratch import materialize

_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: Search = Search()
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per (vec_id, embedding) row.

    ``n_links`` counts the other rows found within the cosine threshold, ``component_id`` is the
    minimum id in the connected component, and ``kept`` is true for rows with that id.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors
    of different dimensions are never linked. Duplicate rows are all returned and linked to each
    other. Null ids are ignored when choosing ``component_id``, so those rows are kept only if their
    component has no non-null id. The threshold is inclusive. Empty input returns no rows, and extra
    columns are ignored.
    """
    vector = when(is_normalizable(col("embedding")), col("embedding"))
    vectors = embeddings.select("vec_id", vector.alias("vector"))
    nodes = vectors.dropna(subset="vector").groupBy("vector")
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    graph = build_graph(nodes, config)
    linked = connected_components(graph.spanning).join(nodes, "node")
    linked = materialize(
        linked.join(graph.lists.select("node", "links"), "node"), "linked"
    )
    components = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id"),
        (F.max("links") == config.max_neighbours).alias("is_crowded"),
    )
    linked = materialize(join_dimension(linked, components, ["component"]), "linked")

    neighbours = linked.filter(~col("is_crowded")).select(
        col("node").alias("other"), "copies"
    )
    graph_counts = join_dimension(graph.links, neighbours, ["other"]).select(
        "node", col("copies").alias("found")
    )
    link_counts = graph_counts.unionByName(
        _count_exact_links(linked.filter("is_crowded"), config)
    )
    link_counts = link_counts.groupBy("node").agg(F.sum("found").alias("found"))
    node_stats = linked.select("node", "component_id").join(link_counts, "node", "left")

    component_id = coalesce("component_id", "first_id", "vec_id")
    return join_dimension(
        vectors, nodes.join(node_stats, "node", "left"), ["vector"], "left"
    ).select(
        "vec_id",
        (coalesce("found", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(graph.recall).alias("audited_recall"),
    )


def _count_exact_links(members: DataFrame, config: Search) -> DataFrame:
    """Return partial counts (``found``) that sum to each node's links to the rest of its component."""
    members = materialize(_flag_core_members(members, config.threshold), "crowds")
    in_core = col("in_core")
    component_stats = members.groupBy("component").agg(
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        ceil(count_if(in_core) / config.block_size).alias("core_parts"),
        ceil(count_if(~in_core) / config.block_size).alias("rim_parts"),
    )
    members = join_dimension(members, component_stats, ["component"])
    core_counts = members.filter(in_core).select(
        "node", col("core_copies") - col("copies")
    )

    n_outer_blocks = col("rim_parts")
    n_core_blocks = col("core_parts")
    node_hash = xxhash64("node")
    block_id = when(in_core, n_outer_blocks + pmod(node_hash, n_core_blocks)).otherwise(
        pmod(node_hash, n_outer_blocks)
    )
    target_blocks = sequence(
        lit(0),
        when(in_core, n_outer_blocks).otherwise(n_outer_blocks + n_core_blocks) - 1,
    )
    replicated = members.filter(n_outer_blocks > 0).select(
        "component",
        "node",
        "vector",
        "copies",
        block_id.alias("part"),
        explode(target_blocks).alias("to"),
    )
    tile_key = xxhash64("component", least("part", "to"), greatest("part", "to"))
    count_links = partial(_count_tile_links, config.threshold)
    return map_blocks(replicated, tile_key, count_links, "node long, found long").union(
        core_counts
    )


def _flag_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Flag members within half the threshold angle of their component's centroid as ``in_core``."""
    by_position = members.select("component", posexplode("vector")).groupBy(
        "component", "pos"
    )
    mean_vector = sort_array(collect_list(struct("pos", "mean"))).mean.alias("centre")
    centroids = (
        by_position.agg(avg("col").alias("mean")).groupBy("component").agg(mean_vector)
    )
    # The counts are correct for any centre, so fall back to all ones if the mean is not normalizable.
    mean = col("centre")
    ones = array_repeat(lit(1.0), size("centre"))
    centroids = centroids.withColumn(
        "centre", when(is_normalizable(mean), mean).otherwise(ones)
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def flag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for indices, unit_vectors in group_by_dimension(batch["vector"]):
                *member_columns, centroid = batch.take(indices).columns
                yield [
                    *member_columns,
                    (unit_vectors * normalize_vectors(centroid)).sum(axis=1)
                    >= min_cosine,
                ]

    members = members.select("component", "node", "vector", "copies")
    with_centroids = join_dimension(members, centroids, ["component"]).select(
        *members.columns, "centre"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in members.dtypes)
    return map_batches(with_centroids, flag_partition, f"{schema}, in_core boolean")


def _count_tile_links(threshold: float, tile: pa.RecordBatch) -> list:
    nodes, copies, block_ids, target_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "part", "to")
    )
    unit_vectors = normalize_vectors(tile["vector"])
    in_lower = block_ids <= target_ids
    in_upper = block_ids >= target_ids
    adjacency = unit_vectors[in_lower] @ unit_vectors[in_upper].T >= threshold
    if block_ids[0] == target_ids[0]:
        adjacency = np.triu(adjacency, 1)
    link_counts = np.concatenate(
        [adjacency @ copies[in_upper], copies[in_lower] @ adjacency]
    )
    return [np.concatenate([nodes[in_lower], nodes[in_upper]]), link_counts]
