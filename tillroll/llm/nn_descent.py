"""Build a nearest-neighbour graph with NN-descent (Dong et al., 2011) for cosine similarity search.

A neighbour's neighbour is likely to be a neighbour. Each round therefore compares a node's forward
and reverse neighbours with each other, and every node keeps its best candidates so far.
Random-hyperplane LSH provides the initial candidates, and a few more projections per round help the
descent escape local optima. All comparisons run in blocks of bounded size.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    isnan,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import label_components
from tillroll.llm.frames import deterministic_sample
from tillroll.llm.tasks import map_batches
from tillroll.llm.vectors import group_by_dimension, map_blocks, normalize_vectors
from tillroll.plans.lookup import join_dimension
from tillroll.sources.scratch import IterationCheckpointer, materialize

_BUCKET_SIZE = 64

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Search:
    """Similarity threshold and search effort. A link is a pair with cosine >= ``threshold``.

    A neighbour list starts with a capacity of ``neighbours``, which doubles whenever it fills with
    links, up to ``max_neighbours``. The search stops once a round adds almost no links and the
    recall check passes: ``audit_queries`` vectors are compared with all others by brute force, and
    their mean recall must reach ``min_recall``.
    """

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 128
    block_size: int = 512
    first_projections: int = 10
    projections_per_round: int = 4
    audit_queries: int = 2000
    min_recall: float = 0.99
    max_rounds: int = 30

    def list_sizes(self) -> list[int]:
        """Return the neighbour list capacities, indexed by link count."""
        return [
            min(
                self.neighbours << (link_count // self.neighbours).bit_length(),
                self.max_neighbours,
            )
            for link_count in range(self.max_neighbours + 1)
        ]


class NeighbourGraph(NamedTuple):
    """The result of a nearest-neighbour search.

    ``lists`` holds each ``node``, its ``neighbours`` (cosine, other) by descending similarity, and
    its number of ``links``. ``spanning`` holds edges ``a < b`` that give the same connected
    components as all discovered links, including those truncated from full neighbour lists.
    """

    lists: DataFrame
    spanning: DataFrame
    recall: float

    @property
    def links(self) -> DataFrame:
        """``node``, ``other`` and ``cosine`` for the stored neighbours that meet the threshold."""
        edges = self.lists.select(
            "node", inline(F.slice("neighbours", 1, col("links")))
        )
        return edges.select("node", "other", "cosine")


def build_graph(nodes: DataFrame, search: Search) -> NeighbourGraph:
    """Build the graph from materialized rows of a unique ``node`` id and a non-zero ``vector``."""
    num_bits = math.ceil(math.log2(max(nodes.count() / _BUCKET_SIZE, 1)))
    ground_truth = materialize(_sample_ground_truth(nodes, search), "audit")
    projections = range(search.first_projections)
    groups = _build_lsh_buckets(nodes, projections, num_bits)
    neighbour_lists = None
    spanning_edges = []
    link_count = None
    checkpointer = IterationCheckpointer("neighbours")
    for _ in range(search.max_rounds):
        candidates = materialize(
            _run_local_joins(groups, nodes, neighbour_lists, search), "candidates"
        )
        spanning_edges.append(
            candidates.filter(isnan("cosine")).select("other", "node").toDF("a", "b")
        )
        neighbour_lists = checkpointer.store(
            _merge_candidates(
                neighbour_lists, candidates.filter(~isnan("cosine")), search
            )
        )
        prev_link_count, (link_count, recall) = link_count, _evaluate_recall(
            neighbour_lists, ground_truth, search
        )
        if (
            prev_link_count is not None
            and link_count - prev_link_count <= link_count / 1000
            and recall >= search.min_recall
        ):
            break
        projections = range(
            projections.stop, projections.stop + search.projections_per_round
        )
        groups = _build_neighbourhoods(neighbour_lists, search).unionByName(
            _build_lsh_buckets(nodes, projections, num_bits)
        )
    if recall < search.min_recall:
        _log.warning("Recall is only %.3f after %d rounds", recall, search.max_rounds)
    return NeighbourGraph(
        neighbour_lists, reduce(DataFrame.union, spanning_edges).distinct(), recall
    )


def _build_lsh_buckets(
    nodes: DataFrame, projections: range, num_bits: int
) -> DataFrame:
    """For each projection, assign nodes with the same hyperplane signature to one ``group``."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for indices, unit_vectors in group_by_dimension(batch["vector"]):
                for projection in projections:
                    rng = np.random.default_rng([projection, unit_vectors.shape[1]])
                    sign_bits = (
                        unit_vectors
                        @ rng.standard_normal((unit_vectors.shape[1], num_bits))
                        > 0
                    )
                    bucket_ids = sign_bits @ (1 << np.arange(num_bits)) + rng.integers(
                        2**62
                    )
                    yield [bucket_ids, batch["node"].take(indices)]

    buckets = map_batches(
        nodes.select("node", "vector"), hash_partition, "group long, node long"
    )
    return buckets.withColumn("is_new", lit(True))


def _build_neighbourhoods(neighbour_lists: DataFrame, search: Search) -> DataFrame:
    """Build one ``group`` per node: itself, its nearest neighbours and its reverse neighbours.

    A node with an expanded list also joins the group of its lowest-id linked neighbour, so a dense
    cluster is compared in full once rather than once per member.
    """
    nearest = F.slice("neighbours", 1, search.neighbours)
    min_linked_id = array_min(F.slice("neighbours.other", 1, col("links")))
    selected = concat(
        nearest,
        F.filter("neighbours", lambda neighbour: neighbour.other == min_linked_id),
    )
    pairs = [("node", "other"), ("other", "node"), ("node", "node")]
    members = array(
        *(struct(xxhash64(a).alias("group"), col(b).alias("node")) for a, b in pairs)
    )
    memberships = neighbour_lists.select("node", inline(selected)).select(
        inline(members), "is_new"
    )
    return memberships.groupBy("group", "node").agg(F.max("is_new").alias("is_new"))


def _run_local_joins(
    groups: DataFrame,
    nodes: DataFrame,
    neighbour_lists: DataFrame | None,
    search: Search,
) -> DataFrame:
    """Compare the members of each changed group, hash-partitioning large groups into blocks."""
    group_sizes = groups.groupBy("group").agg(
        count("*").alias("size"), F.max("is_new").alias("is_new")
    )
    active_groups = group_sizes.filter(col("is_new") & (col("size") > 1)).select(
        "group", "size"
    )
    if neighbour_lists is None:
        nodes = nodes.withColumn("to_beat", lit(-1.0))
    else:
        min_cosine = when(
            size("neighbours") >= search.neighbours, array_min("neighbours.cosine")
        )
        cutoff = least(coalesce(min_cosine, lit(-1.0)), lit(search.threshold))
        nodes = nodes.join(neighbour_lists, "node", "left").withColumn(
            "to_beat", cutoff
        )
    members = join_dimension(groups, active_groups, ["group"])
    members = join_dimension(
        members, nodes.select("node", "vector", "to_beat"), ["node"]
    )
    salt = pmod(xxhash64("group", "vector"), ceil(col("size") / search.block_size))
    members = members.select(
        xxhash64("group", salt).alias("block"), "node", "vector", "to_beat"
    )
    output_schema = "node long, other long, cosine double"
    return map_blocks(
        members, col("block"), partial(_compare_block, search), output_schema
    )


def _compare_block(search: Search, block: pa.RecordBatch) -> list:
    """Return each node's top candidates, followed by spanning edges marked with a NaN cosine."""
    node_ids = block["node"].to_numpy()
    unit_vectors = normalize_vectors(block["vector"])
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    top_indices = np.argsort(-cosines, axis=1)[:, : search.max_neighbours]
    top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
    keep_mask = top_cosines >= block["to_beat"].to_numpy()[:, None]
    keep_mask[:, search.neighbours :] &= (
        top_cosines[:, : -search.neighbours] >= search.threshold
    )
    row_indices = np.nonzero(keep_mask)[0]
    candidates = [
        node_ids[row_indices],
        node_ids[top_indices[keep_mask]],
        top_cosines[keep_mask],
    ]
    if top_cosines[:, 0].max() < search.threshold:
        return candidates
    id_order = np.argsort(node_ids)
    edges = np.nonzero(cosines[np.ix_(id_order, id_order)] >= search.threshold)
    sorted_ids = node_ids[id_order]
    root_ids = sorted_ids[label_components(len(sorted_ids), *edges)]
    is_non_root = root_ids < sorted_ids
    spanning_edges = [
        sorted_ids[is_non_root],
        root_ids[is_non_root],
        np.full(is_non_root.sum(), np.nan),
    ]
    return list(map(np.concatenate, zip(candidates, spanning_edges)))


def _merge_candidates(
    neighbour_lists: DataFrame | None, candidates: DataFrame, search: Search
) -> DataFrame:
    edges = candidates.withColumn("is_new", lit(True))
    if neighbour_lists is not None:
        existing_edges = neighbour_lists.select(
            "node", inline("neighbours")
        ).withColumn("is_new", lit(False))
        edges = edges.unionByName(existing_edges)
    edges = edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "other")
    )
    top_edges = edges.withColumn("place", rank).filter(
        col("place") <= search.max_neighbours
    )
    merged = top_edges.groupBy("node").agg(
        sort_array(collect_list(struct("cosine", "other", "is_new")), False).alias(
            "all"
        ),
        count_if(col("cosine") >= search.threshold).cast("int").alias("links"),
    )
    capacity = lit(search.list_sizes())[col("links")]
    return merged.select(
        "node", F.slice("all", 1, capacity).alias("neighbours"), "links"
    )


def _sample_ground_truth(nodes: DataFrame, search: Search) -> DataFrame:
    """Count ``true_links`` for a bounded sample of nodes by brute-force search over all nodes."""
    nodes = nodes.select("node", "vector")
    sample = deterministic_sample(nodes, "vector", search.audit_queries).orderBy(
        xxhash64("vector")
    )
    sample = sample.limit(search.audit_queries).toArrow()
    queries = {
        unit_vectors.shape[1]: (sample["node"].to_numpy()[indices], unit_vectors)
        for indices, unit_vectors in group_by_dimension(
            sample["vector"].combine_chunks()
        )
    }
    queries = nodes.sparkSession.sparkContext.broadcast(queries)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for _, unit_vectors in group_by_dimension(batch["vector"]):
                if unit_vectors.shape[1] in queries.value:
                    query_ids, query_vectors = queries.value[unit_vectors.shape[1]]
                    blocks = np.array_split(
                        unit_vectors, math.ceil(len(unit_vectors) / search.block_size)
                    )
                    match_counts = (
                        (query_vectors @ block.T >= search.threshold).sum(axis=1)
                        for block in blocks
                    )
                    yield [query_ids, sum(match_counts)]

    counts = map_batches(nodes, count_matches, "node long, matches long").groupBy(
        "node"
    )
    return counts.agg((F.sum("matches") - 1).alias("true_links")).filter(
        col("true_links") > 0
    )


def _evaluate_recall(
    neighbour_lists: DataFrame, ground_truth: DataFrame, search: Search
) -> tuple[int, float]:
    """Return the total link count and the sampled nodes' mean recall at ``max_neighbours``."""
    expected_links = when(
        col("true_links") > 0, least("true_links", lit(search.max_neighbours))
    )
    joined = neighbour_lists.join(broadcast(ground_truth), "node", "left")
    link_count, recall_sum = joined.agg(
        F.sum("links"), F.sum(col("links") / expected_links)
    ).first()
    query_count = ground_truth.count()
    return link_count or 0, (recall_sum or 0) / query_count if query_count else 1.0
