"""Partitioning and clustering layouts that use data skipping in place of indexes.

Each table is partitioned into directories and sorted within each partition. Lookups use partition
pruning, then skip row groups based on min/max statistics or Bloom filters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nullif, substring, url_encode
from pyspark.sql.types import StringType

from tillroll import schemas
from tillroll.sources import files

_PARTITION_COLUMN = "slice_folder"
_PARTITION_NAME_LENGTH = 60


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of an entity's table. ``slice_by`` and ``sort_by`` are SQL expressions."""

    entity: schemas.Entity
    slice_by: str
    sort_by: tuple[str, ...]
    bloom_filters: tuple[str, ...] = ()

    def slice(self) -> Column:
        """Return a row's partition value. Nulls and empty strings share the null partition."""
        return nullif(expr(self.slice_by), lit(""))


PRODUCTS = TableLayout(
    schemas.PRODUCTS, "category_id", ("is_active", "base_price"), ("product_id",)
)
USERS = TableLayout(
    schemas.USERS, "geo_data.state", ("registration_date",), ("user_id",)
)
TRANSACTIONS = TableLayout(
    schemas.TRANSACTIONS,
    slice_by="date_format(date(timestamp), 'yyyy-MM')",
    sort_by=("date(timestamp)", "status", "user_id"),
    bloom_filters=("transaction_id", "user_id", "session_id"),
)


def write_clustered(df: DataFrame, folder: str, layout: TableLayout) -> None:
    """Write a partitioned table. Sorting by the key as well splits large partitions across tasks."""
    labelled_df = df.withColumn(
        _PARTITION_COLUMN, _partition_folder_name(layout.slice())
    )
    sorted_df = labelled_df.orderBy(
        _PARTITION_COLUMN, *map(expr, layout.sort_by), layout.entity.key
    )
    writer = sorted_df.write.partitionBy(_PARTITION_COLUMN)
    writer.option("parquet.bloom.filter.adaptive.enabled", True)
    for column in layout.bloom_filters:
        writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.parquet(files.join(folder, layout.entity.name))


def read_clustered(spark: SparkSession, folder: str, layout: TableLayout) -> DataFrame:
    """Read all partitions of a table."""
    return _read(spark, folder, layout).drop(_PARTITION_COLUMN)


def read_partition(
    spark: SparkSession, folder: str, layout: TableLayout, value: str | None
) -> DataFrame:
    """Read a single partition of a table, pruning the others."""
    target = lit(value or None).cast("string")
    pruned_df = _read(spark, folder, layout).filter(
        col(_PARTITION_COLUMN).eqNullSafe(_partition_folder_name(target))
    )
    return pruned_df.filter(layout.slice().eqNullSafe(target)).drop(_PARTITION_COLUMN)


def _read(spark: SparkSession, folder: str, layout: TableLayout) -> DataFrame:
    schema = layout.entity.schema.add(_PARTITION_COLUMN, StringType())
    return spark.read.schema(schema).parquet(files.join(folder, layout.entity.name))


def _partition_folder_name(value: Column) -> Column:
    """Return a short, filesystem-safe ASCII name. The rows retain the original value."""
    return substring(url_encode(value), 1, _PARTITION_NAME_LENGTH)
