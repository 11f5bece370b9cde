"""Output tables and metrics of a job run, published together atomically."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillroll.concurrency import map_concurrently
from tillroll.sources import files, versions
from tillroll.sources.scratch import write_parquet

log = logging.getLogger(__name__)

METRICS_TABLE = "run_figures"


class JobOutput:
    """Writes tables and metrics to a running job's output directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named table or model."""
        return files.join(self.folder, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return a DataFrame backed by the written files."""
        return write_parquet(df, self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write tables concurrently and return DataFrames backed by the written files."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def report(self, **metrics: float | None) -> None:
        """Log the run's counts or quality metrics and save them alongside its tables."""
        log.info("%s: %s", self.folder, metrics)
        rows = [
            {"figure": name, "value": None if value is None else float(value)}
            for name, value in metrics.items()
        ]
        self.write(
            METRICS_TABLE,
            create_single_partition_df(self.spark, rows, "figure string, value double"),
        )


@contextmanager
def publish(spark: SparkSession, folder: str) -> Iterator[JobOutput]:
    """Stage a run's output. It replaces the previous output only if the block succeeds."""
    with versions.publishing(spark, folder) as path:
        yield JobOutput(spark, path)


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the latest successful run."""
    return spark.read.parquet(files.join(versions.current(spark, folder), name))


def read_metrics(spark: SparkSession, folder: str) -> dict[str, float | None]:
    """Read the metrics reported by the latest successful run."""
    return dict(read_output(spark, folder, METRICS_TABLE).collect())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the schema's column names and types."""
    return spark.range(0).select(
        [lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def create_single_partition_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of run metadata."""
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(1)
