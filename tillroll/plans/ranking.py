"""Global and per-key top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, xxhash64

Ordering = Sequence[Column | str]


def order_by_measure_desc(measure: str, tiebreaker: str) -> list[Column]:
    """Order by ``measure`` descending, then ``tiebreaker`` ascending, with nulls last in both."""
    return [desc_nulls_last(measure), asc_nulls_last(tiebreaker)]


def window_by_key(keys: Sequence[str], in_key_order: bool = False) -> WindowSpec:
    """Return a window partitioned by ``keys``.

    Spark compares an eight-byte sort prefix before comparing full rows, and IDs such as
    ``user_000042`` often share that prefix. Leading with the key hash lets the prefix resolve most
    comparisons. Set ``in_key_order`` to omit the hash and avoid re-sorting already sorted rows.
    """
    if in_key_order:
        return Window.partitionBy(*keys)
    return Window.partitionBy(xxhash64(*keys), *keys)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    limit: int,
    rank: str = "rank",
    in_key_order: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in the ``rank`` column.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per
    key regardless of skew. Null is treated as a regular key value.
    """
    row_number = F.row_number().over(window_by_key(keys, in_key_order).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Ordering, in_key_order: bool = False
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_per_key(df, keys, order, 1, "_place", in_key_order).drop("_place")


def add_row_numbers(df: DataFrame, order: Ordering, rank: str = "rank") -> DataFrame:
    """Add a global row number starting at 1.

    This runs in a single task, so use it only for top-k lists and per-category summaries. Use
    ``tillroll.plans.ordered`` for results that grow with the input.
    """
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
