"""Helpers for subtotals, unions and combining single-row aggregates."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit

# Column with each row's number of grouping keys in ``aggregate_with_totals``; 0 is the grand total.
DEPTH = "depth"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_all(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row with all of their columns."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def aggregate_with_totals(
    df: DataFrame, levels: Sequence[Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate at each grouping level and overall in one pass. The first level must list all keys.

    An all-null placeholder row ensures that a grand total is returned even for empty input, so the
    measures must ignore nulls.
    """
    keys = levels[0]
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("_filler")
    )
    padded = union_by_name([df.withColumn("_filler", lit(False)), placeholder])
    grouping_sets = [["_filler", *level] for level in levels] + [[]]
    depth = sum((1 - grouping(key) for key in keys), lit(0))
    grouped = padded.groupingSets(grouping_sets, "_filler", *keys).agg(
        depth.alias(DEPTH), *measures
    )
    return grouped.filter(~col("_filler").eqNullSafe(True)).drop("_filler")
