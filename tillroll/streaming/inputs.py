"""Parquet streaming sources for live data and historical replay."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import files
from tillroll.sources.scratch import create_scratch_dir


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving files from a directory, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay a static table in micro-batches to backfill a streaming table.

    A table with enough files is streamed in place; otherwise it is first split into more files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = files.join(create_scratch_dir(spark, "replay"), "rows")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )
