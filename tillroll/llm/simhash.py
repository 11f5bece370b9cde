"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

A covering family is a set of bit masks such that any two fingerprints within a given Hamming
distance are equal under at least one mask. Comparing only the fingerprints that match under a mask
therefore produces no false negatives.

Fingerprints are deduplicated before the search, so exact copies collapse to one row. Oversized
buckets are subdivided rather than truncated, using masks over the bits that may still differ.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    struct,
)

from tillroll.llm.arrays import label_components
from tillroll.llm.frames import document_key
from tillroll.llm.tasks import map_batches, make_text_udf, slice_by_size, text_or_empty
from tillroll.llm.words import shingle_hashes
from tillroll.plans.graphs import connected_components
from tillroll.plans.lookup import join_dimension
from tillroll.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_FINGERPRINT_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Fingerprints match if their Hamming distance is at most ``max_distance``, and groups are the
    connected components of those matches. Null, empty and blank texts have fingerprint 0, which
    matches like any other. Duplicate rows are preserved. Rows with null ids are matched too, but
    ``component_id`` is null only if every id in the group is null. Texts are never truncated, tied
    bits resolve to 0, empty input returns no rows, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _cluster_fingerprints(fingerprints, max_distance)
    return join_dimension(fingerprints, groups, ["fingerprint"]).select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group (lowest id, nulls last), preserving all columns."""
    groups = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = groups.select(col("first").alias("doc"))
    # Cast to the materialized key's exact type so the join can reuse the dropDuplicates shuffle.
    join_key = document_key().cast(canonical_keys.schema["doc"].dataType)
    keyed_docs = docs.select(join_key.alias("doc"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["doc"])
        .join(canonical_keys.distinct(), "doc")
        .select("row.*")
    )


def simhash(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``, the strict bitwise majority of its shingle hashes."""
    return make_text_udf(spark, partial(_simhash_batch, shingle_words), "long")(
        text_or_empty()
    )


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks such that one clears any ``radius`` bits outside ``fixed_mask``.

    Each free bit is assigned a non-zero vector over GF(2) with ``radius + 1`` components, and each
    such vector defines a mask that clears the bits orthogonal to it. No ``radius`` vectors span
    the space, so some vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
    masks = []
    for vector in vectors:
        unsigned_mask = sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        masks.append(
            fixed_mask
            | int.from_bytes(unsigned_mask.to_bytes(8, "big"), "big", signed=True)
        )
    return masks


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = 1024
) -> DataFrame:
    """Return edges ``a < b`` with the same connected components as all pairs within ``radius``.

    Pairwise comparison is limited to ``bucket_size`` fingerprints per bucket. Each subdivision
    fixes over half of a bucket's free bits, so three levels are enough for any input at radius 2.
    """
    if bucket_size < 2**radius:
        raise ValueError(f"a bucket must hold at least {2**radius} fingerprints")
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks = [0]
    levels = []
    while masks:
        levels.append(
            materialize(_find_candidate_buckets(pending, masks, radius), "buckets")
        )
        pending = (
            levels[-1].filter(col("count") > bucket_size).select("fingerprint", "mask")
        )
        masks = pending.agg(collect_set("mask")).first()[0]
    entries = reduce(DataFrame.unionByName, levels).filter(col("count") <= bucket_size)
    buckets = entries.groupBy("mask", "key").agg(
        collect_set("fingerprint").alias("members")
    )
    build_edges = partial(_link_buckets, radius)
    return map_batches(
        buckets.select("members"), build_edges, "a long, b long"
    ).distinct()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(docs.sparkSession, shingle_words).alias("fingerprint")
    return materialize(
        docs.select(document_key().alias("doc"), fingerprint), "fingerprints"
    )


def _simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    votes = np.zeros((len(texts), _BITS), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for hashes in shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
            votes[row] += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(np.packbits(votes > 0).view("<i8"))


def _cluster_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the lowest document key in its group."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("own")), "nodes"
    )
    components = connected_components(find_spanning_edges(nodes, radius))
    components = components.withColumnRenamed("node", "fingerprint")
    by_component = components.join(nodes, "fingerprint").groupBy("component")
    canonical_keys = join_dimension(
        components, by_component.agg(F.min("own").alias("first")), ["component"]
    )
    return nodes.join(canonical_keys, "fingerprint", "left").select(
        "fingerprint", coalesce("first", "own").alias("first")
    )


def _find_candidate_buckets(
    entries: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Bucket each entry by the covering family of its current mask, dropping singleton buckets."""
    child_masks = map_from_arrays(
        lit(masks).cast("array<long>"),
        lit([covering_masks(radius, mask) for mask in masks]).cast(
            "array<array<long>>"
        ),
    )
    bucketed = entries.withColumn("finer", explode(child_masks[col("mask")])).select(
        "fingerprint",
        col("finer").alias("mask"),
        col("fingerprint").bitwiseAND(col("finer")).alias("key"),
    )
    candidate_buckets = bucketed.groupBy("mask", "key").count().filter(col("count") > 1)
    return join_dimension(bucketed, candidate_buckets, ["mask", "key"])


def _link_buckets(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        buckets = batch.column("members")
        sizes = buckets.value_lengths().to_numpy()
        for chunk in slice_by_size(sizes, _FINGERPRINT_BATCH_SIZE):
            yield _build_star_edges(
                buckets[chunk].flatten().to_numpy(), sizes[chunk], radius
            )


def _build_star_edges(members: np.ndarray, sizes: np.ndarray, radius: int) -> list:
    """Compare all pairs within each bucket and return at most one edge per fingerprint."""
    distinct, nodes = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    left = []
    right = []
    for offset in range(1, sizes.max() + 1):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        left.append(nodes[matches])
        right.append(nodes[matches + offset])
    roots = distinct[
        label_components(len(distinct), np.concatenate(left), np.concatenate(right))
    ]
    return [roots[roots < distinct], distinct[roots < distinct]]
