"""Inspect a JSON delivery or its archive table before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, map_keys

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.visits import cart_units
from tillroll.plans.ranking import add_row_numbers
from tillroll.schemas import SESSIONS_TO_STORE, TRANSACTIONS
from tillroll.sources import deliveries


def transaction_records(spark: SparkSession, delivery: str) -> DataFrame:
    """Parse each delivered transaction into a typed row with its parse status.

    Files may be JSON Lines or a single JSON array. Invalid records retain their raw text.
    """
    records = deliveries.read_numbered_records(spark, delivery, TRANSACTIONS)
    return deliveries.parse_records(records, TRANSACTIONS)


def session_manifest(spark: SparkSession, delivery: str) -> DataFrame:
    """Return statistics for each delivered session file, numbered in load order."""
    records = deliveries.read_delivery(spark, delivery, SESSIONS_TO_STORE)
    sessions = deliveries.parse_records(records, SESSIONS_TO_STORE)
    file_stats = sessions.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(col("outcome") == deliveries.MALFORMED).alias("malformed"),
        sum_or_zero(array_size("page_views")).alias("page_views"),
        sum_or_zero(array_size(map_keys("cart_contents"))).alias("cart_lines"),
        sum_or_zero(cart_units()).alias("cart_units"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    manifest = add_row_numbers(file_stats, ["file_name"], rank="load_order")
    return manifest.select("file_name", "load_order", *file_stats.columns[1:])
