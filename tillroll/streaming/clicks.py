"""Streaming tables over page views and cart events, tolerant of late and duplicate events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.times import hour_start, seconds_between, to_epoch_seconds
from tillroll.sources import files
from tillroll.sources.tables import MergedTable
from tillroll.streaming.live import StreamingTable
from tillroll.streaming.running import CATCH_UP, StreamConfig, deduplicate_stream
from tillroll.vocabulary import PRODUCT_PAGE, PURCHASE_PATH, is_checkout_view

_EVENT_KEY = ["session_id", "seq"]


def _time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the timestamp's bucket index, with ``width`` truncated to whole seconds."""
    return call_function(
        "div", to_epoch_seconds(timestamp), lit(int(width.total_seconds()))
    )


class HourlyFunnel(StreamingTable):
    """Page views and exact distinct session counts at each funnel stage, per clock hour.

    Streaming queries do not support distinct counts, so each event is exploded into up to three
    metric rows for its hour: one for the page view, one for the session and one for the funnel
    stage. After a single deduplication step, every metric is a plain count.
    """

    _STAGES = (
        "product_sessions",
        "cart_sessions",
        "checkout_sessions",
        "confirmed_sessions",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(MergedTable(spark, folder, ["hour_start"]))

    def track(self, stream: DataFrame) -> DataFrame:
        def build_metric(metric_name: str, seq: Column) -> Column:
            return struct(
                lit(metric_name).alias("counted_in"), seq.cast("long").alias("seq")
            )

        stage_metrics = [
            when(col("page_type") == page, build_metric(stage, lit(None)))
            for stage, page in zip(self._STAGES, PURCHASE_PATH)
        ]
        metrics = array(
            build_metric("page_views", col("seq")),
            build_metric("sessions", lit(None)),
            coalesce(*stage_metrics),
        )
        hour = hour_start(col("timestamp")).alias("hour_start")
        exploded_df = stream.select(hour, "session_id", inline(metrics)).dropna(
            subset=["counted_in"]
        )
        metric_names = ("page_views", "sessions", *self._STAGES)
        return (
            deduplicate_stream(exploded_df, *exploded_df.columns)
            .groupBy("hour_start")
            .agg(
                *(
                    count_if(col("counted_in") == name).alias(name)
                    for name in metric_names
                )
            )
        )


class ActivitySessionizer(StreamingTable):
    """Splits each session into activity windows. A gap longer than ``idle`` starts a new one.

    Each micro-batch builds windows from its own events only, and the table merges those within
    the idle timeout of each other. A late event that bridges two windows merges them into one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, idle: timedelta = timedelta(minutes=30)
    ):
        super().__init__(
            MergedTable(spark, folder, ["session_id"], self._join_close_spells)
        )
        self.idle = idle

    def track(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select(*_EVENT_KEY, "timestamp", "page_type"), *_EVENT_KEY
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        # Buckets are one idle timeout wide, so a session's events in a bucket always share a window.
        # Aggregating them before the shuffle leaves one row per bucket, even for a crawler.
        return self._fuse(
            self._as_spells(batch_df), _time_bucket(col("first_view"), self.idle)
        )

    def _join_close_spells(self, activity_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("session_id").orderBy(
            "first_view", "first_seq"
        )
        previous_end = F.max("last_view").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = activity_df.withColumn(
            "after_pause", col("first_view") > previous_end + self.idle
        )
        numbered_df = flagged_df.withColumn(
            "spell_no", count_if("after_pause").over(window_spec)
        )
        return self._fuse(numbered_df, col("spell_no"))

    @staticmethod
    def _as_spells(events: DataFrame) -> DataFrame:
        return events.select(
            "session_id",
            *(col("timestamp").alias(name) for name in ("first_view", "last_view")),
            *(col("seq").alias(name) for name in ("first_seq", "last_seq")),
            *(col("page_type").alias(name) for name in ("entry_page", "exit_page")),
            lit(1).alias("page_count"),
            is_checkout_view().eqNullSafe(True).alias("reached_checkout"),
        )

    @staticmethod
    def _fuse(activity_df: DataFrame, group_key: Column) -> DataFrame:
        aggregated_df = activity_df.groupBy("session_id", group_key).agg(
            F.min(struct("first_view", "first_seq", "entry_page")).alias("entry"),
            F.max(struct("last_view", "last_seq", "exit_page")).alias("exit"),
            F.sum("page_count").alias("page_count"),
            bool_or("reached_checkout").alias("reached_checkout"),
        )
        return aggregated_df.select(
            "session_id", "entry.*", "exit.*", "page_count", "reached_checkout"
        )


class ViewToCart:
    """Joins each product view to that product's add-to-cart events up to ``within`` later."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = timedelta(minutes=10),
    ):
        self.spark = spark
        self.folder = folder
        self.path = files.join(folder, "matches")
        self.within = within

    def track(self, page_events: DataFrame, cart_events: DataFrame) -> DataFrame:
        """Build the stream-stream join of views and cart adds. Either event may arrive first.

        Each add is replicated to its own time bucket and the previous one. Including the bucket in
        the join key limits comparisons to nearby events and spreads long sessions across tasks.
        """
        views = page_events.filter(col("page_type") == PRODUCT_PAGE).select(
            "session_id",
            "product_id",
            _time_bucket(col("timestamp"), self.within).alias("slot"),
            col("seq").alias("view_seq"),
            col("timestamp").alias("viewed_at"),
        )
        cart_adds = cart_events.filter(col("quantity") > 0).select(
            "session_id",
            "product_id",
            "quantity",
            col("seq").alias("cart_seq"),
            col("timestamp").alias("added_at"),
        )
        viewed_at = col("viewed_at")
        added_at = col("added_at")
        add_bucket = _time_bucket(added_at, self.within)
        bucketed_adds = deduplicate_stream(
            cart_adds, "session_id", "cart_seq"
        ).withColumn("slot", explode(array(add_bucket, add_bucket - 1)))
        candidate_pairs = deduplicate_stream(views, "session_id", "view_seq").join(
            bucketed_adds, ["session_id", "product_id", "slot"]
        )
        return candidate_pairs.filter(
            added_at.between(viewed_at, viewed_at + self.within)
        ).select(
            "session_id",
            "view_seq",
            "cart_seq",
            "product_id",
            "quantity",
            seconds_between(viewed_at, added_at).alias("seconds_to_cart"),
        )

    def start(
        self,
        page_events: DataFrame,
        cart_events: DataFrame,
        config: StreamConfig = CATCH_UP,
    ) -> StreamingQuery:
        """Start or resume the query. The file sink's commit log ensures exactly-once output."""
        writer = self.track(page_events, cart_events).writeStream.format("parquet")
        return config.start(self.spark, writer.option("path", self.path), self.folder)

    def follow(
        self,
        page_events: DataFrame,
        cart_events: DataFrame,
        config: StreamConfig = CATCH_UP,
    ) -> DataFrame:
        """Run the query until it terminates and return all matches so far."""
        self.start(page_events, cart_events, config).awaitTermination()
        schema = self.track(page_events, cart_events).schema
        return self.spark.read.schema(schema).parquet(self.path)
