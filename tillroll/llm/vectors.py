"""Helpers for processing blocks of vectors as double-precision matrices."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from tillroll.llm.tasks import map_batches

_ROWS_PER_OUTPUT_BATCH = 50_000


def is_normalizable(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of the same dimension, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and normalized vectors for each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, normalize_vectors(vectors.take(indices))


def map_blocks(
    df: DataFrame,
    block_id: Column,
    func: Callable[[pa.RecordBatch], list],
    return_ddl: str,
) -> DataFrame:
    """Apply ``func``, which returns NumPy columns, to each small group of rows by ``block_id``.

    Unlike ``applyInArrow``, this transfers thousands of blocks between the JVM and Python at once.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        results, buffer_size = [], 0
        for _, runs in groupby(_runs(batches), itemgetter(0)):
            results.append(func(pa.concat_batches([run for _, run in runs])))
            buffer_size += len(results[-1][0]) + 1
            if buffer_size >= _ROWS_PER_OUTPUT_BATCH:
                yield list(map(np.concatenate, zip(*results)))
                results, buffer_size = [], 0
        if results:
            yield list(map(np.concatenate, zip(*results)))

    sorted_df = (
        df.withColumn("block", block_id)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    return map_batches(sorted_df, process_partition, return_ddl)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        block_ids = batch["block"].to_numpy()
        boundaries = np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(block_ids)]):
            yield block_ids[start], batch.slice(start, stop - start)
