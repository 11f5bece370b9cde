"""Helpers for running NumPy and Arrow code in Spark tasks, in slices of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillroll.shipping import ship_package

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 4 * 2**20


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return contiguous slices of whole items.

    Only the last item of a slice can take its total size over ``target_size``.
    """
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``slice_bytes`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func(texts, *others)``, which returns one value per text.

    The UDF's first argument must not be null; see ``text_or_empty``.
    """
    ship_package(spark)
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns)).cast(arrow_type)
            for chunk in text_slices(columns[0], slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so the optimizer does not copy the call into each filter that uses it.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    return_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain lists of columns."""
    ship_package(df.sparkSession)
    schema = DataType.fromDDL(return_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(apply_and_cast, schema)


def map_texts(
    df: DataFrame,
    func: Callable[..., list],
    return_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func(texts, *others)`` to the columns of ``df``, producing any number of rows."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in text_slices(batch.column(0), slice_bytes):
                yield func(*batch[chunk].columns)

    return map_batches(df, apply_in_slices, return_ddl)
