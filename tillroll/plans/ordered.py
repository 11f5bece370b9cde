"""Skew-tolerant running totals and lead/lag lookups.

A window processes each key in a single task, which works well without hot keys. If there is a hot
key, rows are first range-partitioned into similarly sized blocks so that it spans consecutive
blocks. Windows then run within each block, and only one-row summaries cross block boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.plans.ranking import window_by_key
from tillroll.plans.sizes import has_hot_key
from tillroll.sources.scratch import materialize

BLOCK = "block"
_KEY_HASH = "_block_key_hash"


@dataclass(frozen=True)
class RunningTotal:
    """Cumulative sum of a non-null column, including the current row."""

    column: str

    def summary(self, sort_key: Column) -> Column:
        """Return the block subtotal to carry over to later blocks of the same key."""
        return F.sum(self.column)

    def from_others(self, column: str, window: WindowSpec) -> Column:
        """Sum ``column`` over the preceding rows of the window."""
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def result(self, within_block: Column, across_blocks: Column) -> Column:
        """Add the current value to the totals of the preceding rows and blocks."""
        return col(self.column) + zeroifnull(within_block) + zeroifnull(across_blocks)


@dataclass(frozen=True)
class NearestValue:
    """Previous non-null value of a column, or the next one if ``ahead`` is set."""

    column: str
    ahead: bool = False

    def summary(self, sort_key: Column) -> Column:
        """Return the block's last non-null value, or its first if ``ahead`` is set."""
        agg_func = min_by if self.ahead else max_by
        return agg_func(self.column, when(col(self.column).isNotNull(), sort_key))

    def from_others(self, column: str, window: WindowSpec) -> Column:
        """Apply ``lead`` or ``lag`` over the window, ignoring nulls."""
        return expr(f"{'lead' if self.ahead else 'lag'}(`{column}`) IGNORE NULLS").over(
            window
        )

    def result(self, within_block: Column, across_blocks: Column) -> Column:
        """Return the value from the current block, falling back to the one from other blocks."""
        return coalesce(within_block, across_blocks)


Scans = Mapping[str, RunningTotal | NearestValue]


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Scans,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add one column per scan, computed in ascending ``order`` within each non-null key.

    Checks for skew first, on ``sized_by`` if given. Pass it when ``df`` is expensive to compute and
    a cheaper DataFrame has at least as many rows per key, such as the input before deduplication.
    ``order`` should be unique within a key, because ties cannot be split across partitions.
    """
    if has_hot_key(df if sized_by is None else sized_by, keys):
        return _scan_in_blocks(df, keys, order, scans)
    window = window_by_key(keys).orderBy(*order)
    # Partition by the keys alone so a downstream aggregation or join can reuse this shuffle.
    return df.repartition(*keys).withColumns(
        {
            name: scan.result(scan.from_others(scan.column, window), lit(None))
            for name, scan in scans.items()
        }
    )


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` and add a ``BLOCK`` ID, non-decreasing in ``order`` within each key.

    Range boundaries are sampled, so the result is materialized to keep blocks stable across reads.
    """
    hashed = df.withColumn(_KEY_HASH, xxhash64(*keys))
    partitioned = hashed.repartitionByRange(_KEY_HASH, *order)
    return materialize(partitioned.withColumn(BLOCK, spark_partition_id()), "blocks")


def get_boundary_key_rows(blocks: DataFrame) -> DataFrame:
    """Return all rows for keys that start a block; only these keys can span multiple blocks."""
    # Safe to broadcast: one row per block, regardless of data volume.
    first_keys = (
        blocks.groupBy(BLOCK).agg(F.min(_KEY_HASH).alias(_KEY_HASH)).drop(BLOCK)
    )
    return blocks.join(broadcast(first_keys), _KEY_HASH, "semi")


def _scan_in_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], scans: Scans
) -> DataFrame:
    blocks = split_into_blocks(df, keys, order)
    block_window = Window.partitionBy(*keys).orderBy(BLOCK)
    row_window = window_by_key([*keys, BLOCK]).orderBy(*order)
    carry_cols = {name: f"_{name}_across" for name in scans}

    summaries = (
        get_boundary_key_rows(blocks)
        .groupBy(*keys, BLOCK)
        .agg(
            *(scan.summary(struct(*order)).alias(name) for name, scan in scans.items())
        )
    )
    # At most two rows per block: its first and last keys.
    carryover = summaries.select(
        *keys,
        BLOCK,
        *(
            scan.from_others(name, block_window).alias(carry_cols[name])
            for name, scan in scans.items()
        ),
    )
    results = [
        scan.result(
            scan.from_others(scan.column, row_window), col(carry_cols[name])
        ).alias(name)
        for name, scan in scans.items()
    ]
    joined = blocks.join(broadcast(carryover), [*keys, BLOCK], "left")
    return joined.select(*df.columns, *results)
