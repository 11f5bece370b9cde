"""The keyed session store, kept current from a stream of nested sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.session_rows import flatten_sessions
from tillroll.sources import store
from tillroll.streaming.live import StreamingTable


class SessionUpsert(StreamingTable):
    """Keeps the row with the highest ``load_seq`` per key, regardless of arrival order."""

    def __init__(self, spark: SparkSession, store_folder: str):
        super().__init__(store.session_table(spark, store_folder))

    def track(self, stream: DataFrame) -> DataFrame:
        return flatten_sessions(
            stream, "load_seq", lit(None).cast("string").alias("source_file")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch directly, as the query is stateless and the upsert is idempotent."""
        self.table.merge(batch_df)
