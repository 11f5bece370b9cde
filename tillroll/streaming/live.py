"""Base class for tables updated by a streaming query, with the checkpoint stored alongside."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import files
from tillroll.sources.scratch import passing_folder
from tillroll.sources.tables import MergedTable
from tillroll.streaming.running import CATCH_UP, StreamConfig


class StreamingTable(ABC):
    """Merges each micro-batch into a table exactly once. Subclasses define the transformations."""

    def __init__(self, table: MergedTable):
        self.table = table

    @abstractmethod
    def track(self, stream: DataFrame) -> DataFrame:
        """Build the streaming transformation whose new or updated rows form each micro-batch."""

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to merge into the table for one micro-batch."""
        return batch_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch.

        The batch is materialized first so that streaming state is updated exactly once, whether
        the rows are then read several times or, on a replay, not at all.
        """
        spark = self.table.spark
        with passing_folder(spark, "batch") as folder:
            path = files.join(folder, "rows")
            batch_df.write.parquet(path)
            materialized_df = spark.read.schema(batch_df.schema).parquet(path)
            self.table.merge(self.changes(materialized_df), batch_id)

    def start(
        self, stream: DataFrame, config: StreamConfig = CATCH_UP
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        writer = (
            self.track(stream).writeStream.outputMode("update").foreachBatch(self.apply)
        )
        return config.start(stream.sparkSession, writer, self.table.folder)

    def follow(self, stream: DataFrame, config: StreamConfig = CATCH_UP) -> DataFrame:
        """Run the query until it terminates and return the table."""
        self.start(stream, config).awaitTermination()
        return self.table.read()
