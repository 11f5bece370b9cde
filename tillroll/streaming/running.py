"""Checkpoints, triggers and stateful deduplication for streaming queries.

No query here sets a watermark. Duplicates must be detected and late rows counted regardless of
delay, so seen IDs stay in Spark's state store indefinitely. The store is disk-backed (RocksDB), and
a micro-batch costs one lookup per row no matter how much history it holds.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sources import files

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every state store in every partition preallocates 4 MB of disk, regardless of usage.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Counting state rows costs a lookup before every write and is only used in progress reports.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a join opens and commits one state store per partition instead of four.
    # A resumed query keeps its original format.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_STARTING = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Trigger configuration for a streaming query.

    ``every`` is a processing-time interval such as ``"1 minute"``. If unset, the query processes
    all new input since the last run and stops (``availableNow``), which suits scheduled jobs.
    """

    every: str | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, folder: str
    ) -> StreamingQuery:
        """Start a query that checkpoints under ``folder``, or resume from that checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", files.join(folder, "_progress"))
        # A query copies the session config on startup, so it can be restored immediately.
        with _STARTING, _temporary_spark_conf(spark, _STATE_ON_DISK):
            return writer.trigger(**trigger).start()


# Process all available input, then stop.
CATCH_UP = StreamConfig()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys``, within and across micro-batches."""
    return _deduplicate_before_shuffle(stream, list(keys)).dropDuplicates(list(keys))


def _deduplicate_before_shuffle(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so a hot key would overload a single task.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            indexed_table = pa.table(batch.select(keys)).append_column(
                "at", [np.arange(len(batch))]
            )
            first_indices = indexed_table.group_by(keys, use_threads=False).aggregate(
                [("at", "min")]
            )
            yield batch.take(first_indices["at_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
