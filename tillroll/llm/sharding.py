"""Partition documents into shards of equal byte size and similar metadata using a k-d tree.

Each leaf is a shard. A node is split along its widest dimension at the weighted median, or at the
proportional quantile if its leaf count is odd. All nodes of a level are split together. Medians
are found by iterative histogram refinement in Spark, so no node is ever sorted or collected in a
single task, and only one row per node reaches the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    call_function,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tillroll.llm.frames import add_shuffled_row_number
from tillroll.plans.lookup import join_dimension
from tillroll.sources.scratch import IterationCheckpointer

# A position is a quantized coordinate followed by hash bits, so a hot value can be split.
_COORDINATE_BITS = 24
_TIEBREAK_BITS = 38
# Rows of an oversized group share this many leading hash bits, which keeps them adjacent.
_GROUP_BITS = 14
_BINS = 4096

# As fractions of the shard size: the largest group that is never split, and the split tolerance.
_MAX_GROUP_FRACTION = 0.1
_PRECISION = 1e-3


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    group: Column,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, a shuffled, gapless 0-based index within the shard.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. Numeric and temporal
    dimensions keep their order and other types are categorical; each is min-max scaled to [0, 1].
    Rows with the same ``group`` share a shard. Only groups above 10% of a shard can be split.

    Null and non-finite coordinates sort first, null is a valid group key, and a null size counts
    as one byte. Ties on a dimension are broken by hash. Duplicate rows get the same shard but
    distinct slots. Rows are never split, so some shards stay empty if there are few, very large or
    no rows. Existing ``shard`` and ``slot`` columns are overwritten and all others are preserved.
    ``docs`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    df = docs.select(
        array(*(_coordinate(docs, dimension) for dimension in dimensions)).alias(
            "point"
        ),
        greatest(size.cast("long"), lit(1)).alias("bytes"),
        xxhash64(group).alias("group"),
        struct("*").alias("row"),
    )
    axes = [col("point")[axis] for axis in range(len(dimensions))]
    total_bytes, *ranges = df.agg(
        F.sum("bytes"), *(struct(F.min(x), F.max(x)) for x in axes)
    ).first()
    shards = shards or math.ceil((total_bytes or 1) / target_bytes)
    shard_bytes = (total_bytes or 0) / shards

    df = _with_assignment_units(df, _MAX_GROUP_FRACTION * shard_bytes)
    units = df.groupBy("unit").agg(
        F.sum("bytes").alias("bytes"), F.min("point").alias("point")
    )
    units = units.select(
        "unit",
        "bytes",
        array(
            *(_quantize_coordinate(x, *bounds) for x, bounds in zip(axes, ranges))
        ).alias("positions"),
        lit(0).alias("shard"),
        lit(shards).alias("leaves"),
    )
    checkpointer = IterationCheckpointer("level")
    for _ in range((shards - 1).bit_length()):
        units = _split_nodes(
            checkpointer.store(units), len(axes), _PRECISION * shard_bytes
        )

    assigned = join_dimension(df, units.select("unit", "shard"), ["unit"])
    assigned = assigned.select(col("row").withField("shard", col("shard")).alias("row"))
    return add_shuffled_row_number(
        assigned.select("row.*"), "shard", col("doc_id"), "slot"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _coordinate(docs: DataFrame, dimension: Column) -> Column:
    data_type = docs.select(dimension).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return unix_micros(dimension.cast("timestamp")).cast("double")
    if isinstance(data_type, NumericType):
        value = dimension.cast("double")
        return when(F.abs(value) < math.inf, value)
    return when(dimension.isNotNull(), xxhash64(dimension).cast("double"))


def _quantize_coordinate(
    coordinate: Column, low: float | None, high: float | None
) -> Column:
    normalized = lit(0.0) if low == high else (coordinate - low) / (high - low)
    quantized = floor(coalesce(normalized, lit(0.0)) * (2**_COORDINATE_BITS - 1))
    return shiftleft(quantized, _TIEBREAK_BITS) + shiftrightunsigned(
        "unit", 64 - _TIEBREAK_BITS
    )


def _with_assignment_units(df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Add ``unit``, the assignment key: the group hash, salted by id for oversized groups."""
    groups = df.groupBy("group").agg(
        F.sum("bytes").alias("all"), F.min("point").alias("shared")
    )
    oversized = _materialize_for_broadcast(
        groups.filter(col("all") > max_group_bytes).drop("all")
    )
    salt = shiftrightunsigned(xxhash64("row.doc_id"), _GROUP_BITS)
    unit = col("group").bitwiseXOR(when(col("shared").isNull(), 0).otherwise(salt))
    joined = df.join(oversized, "group", "left")
    return joined.withColumns({"unit": unit, "point": coalesce("shared", "point")})


def _materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame (at most a few rows per shard) and mark it for broadcast."""
    return broadcast(df.sparkSession.createDataFrame(df.toArrow(), df.schema))


def _split_nodes(units: DataFrame, num_axes: int, tolerance_bytes: float) -> DataFrame:
    """Assign each unit to a child node, identified by its first ``shard`` and ``leaves`` count."""
    searches = _materialize_for_broadcast(_init_split_searches(units, num_axes))
    is_active = (col("low") < col("high")) & (col("between") > tolerance_bytes)
    while not searches.filter(is_active).isEmpty():
        narrowed = _narrow_split_searches(units, searches.filter(is_active))
        searches = _materialize_for_broadcast(
            narrowed.unionByName(searches.filter(~is_active))
        )

    high_if_closer = when(2 * col("wanted") >= col("between"), col("high"))
    splits = searches.select(
        "shard", "axis", high_if_closer.otherwise(col("low") - 1).alias("cut")
    )
    is_right = col("positions")[col("axis")] > col("cut")
    num_leaves = col("leaves")
    return units.join(splits, "shard", "left").select(
        "unit",
        "bytes",
        "positions",
        (col("shard") + when(is_right, _left_leaf_count()).otherwise(0)).alias("shard"),
        when(~is_right, _left_leaf_count())
        .otherwise(num_leaves - _left_leaf_count())
        .alias("leaves"),
    )


def _left_leaf_count() -> Column:
    return shiftright("leaves", 1)


def _init_split_searches(units: DataFrame, num_axes: int) -> DataFrame:
    """Initialize the split point search along each non-leaf node's widest axis.

    ``between`` is the byte count in the range [``low``, ``high``], and ``wanted`` is how many of
    those bytes should go to the left child.
    """
    extents = []
    for axis in range(num_axes):
        low = F.min(col("positions")[axis])
        high = F.max(col("positions")[axis])
        width = shiftright(high, _TIEBREAK_BITS) - shiftright(low, _TIEBREAK_BITS)
        fields = {"narrowness": -width, "axis": lit(axis), "low": low, "high": high}
        extents.append(struct(*(value.alias(name) for name, value in fields.items())))
    nodes = units.filter(col("leaves") > 1).groupBy("shard", "leaves")
    nodes = nodes.agg(
        array_min(array(*extents)).alias("widest"), F.sum("bytes").alias("between")
    )
    left_bytes = col("between") / col("leaves") * _left_leaf_count()
    return nodes.select(
        "shard", "widest.*", "between", left_bytes.alias("wanted")
    ).drop("narrowness")


def _narrow_split_searches(units: DataFrame, searches: DataFrame) -> DataFrame:
    """Narrow each search to the histogram bin where the cumulative bytes reach ``wanted``."""
    position = col("positions")[col("axis")]
    low = col("low")
    high = col("high")
    bin_width = call_function("div", high - low, lit(_BINS)) + 1
    bins = (
        units.join(searches, "shard")
        .filter(position.between(low, high))
        .withColumn("bin", call_function("div", position - low, bin_width))
        .groupBy("shard", "axis", "wanted", "bin")
        .agg(F.min(position), F.max(position), F.sum("bytes"))
        .toDF("shard", "axis", "wanted", "bin", "low", "high", "between")
    )
    preceding_bytes = F.sum("between").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - col("between")
    bins = bins.withColumn("wanted", col("wanted") - preceding_bytes).drop("bin")
    return bins.filter((col("wanted") > 0) & (col("wanted") <= col("between")))
