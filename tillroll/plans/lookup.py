"""Fact-to-dimension joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_KEY_HASH = "_key_hash"


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key (inner, left, semi or anti).

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed fact partitions across tasks, but only when both sides come directly from a
    shuffle. A dimension just reduced to one row per key reuses its existing partitioning, leaving
    the hot key in one task. Adding the key hash to the join keys forces a shuffle on both sides
    and gives the sort a cheap leading column.
    """
    key_hash = xxhash64(*keys)
    joined = facts.withColumn(_KEY_HASH, key_hash).join(
        dimension.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)
