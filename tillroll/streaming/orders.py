"""Streaming tables over transactions, tolerant of late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.times import format_year_month
from tillroll.operators.baskets import multi_product_baskets, product_pairs
from tillroll.operators.customers import customer_totals, with_lifetime_value
from tillroll.operators.lines import with_categories
from tillroll.operators.sales import category_orders
from tillroll.sources.tables import MergedTable
from tillroll.streaming.live import StreamingTable
from tillroll.streaming.running import deduplicate_stream


def _deduplicate_orders(transactions: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        transactions.select("transaction_id", *columns), "transaction_id"
    )


class DailyRevenue(StreamingTable):
    """Orders, revenue and discounts per day and payment method."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(MergedTable(spark, folder, ["day", "payment_method"]))

    def track(self, stream: DataFrame) -> DataFrame:
        orders = _deduplicate_orders(
            stream, "timestamp", "payment_method", "total", "discount"
        )
        return orders.groupBy(
            col("timestamp").cast("date").alias("day"), "payment_method"
        ).agg(
            count("*").alias("transactions"),
            sum_or_zero("total").alias("revenue"),
            sum_or_zero("discount").alias("discounts"),
        )


class CustomerValue(StreamingTable):
    """Totals, lifetime value and tier per customer. Each micro-batch upserts only changed rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(MergedTable(spark, folder, ["user_id"]))

    def track(self, stream: DataFrame) -> DataFrame:
        orders = _deduplicate_orders(
            stream, "user_id", "timestamp", "total", "discount"
        )
        return customer_totals(orders)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return with_lifetime_value(batch_df)


class ProductPairs(StreamingTable):
    """Product co-occurrence counts, computed per micro-batch and summed on merge."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            MergedTable(spark, folder, ["product_a", "product_b"], self._add_up)
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_orders(
            multi_product_baskets(stream), "timestamp", "products"
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return product_pairs(batch_df)

    @staticmethod
    def _add_up(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("product_a", "product_b").agg(
            F.sum("co_occurrence_count").alias("co_occurrence_count"),
            F.max("last_bought").alias("last_bought"),
        )


class CategoryRevenue(StreamingTable):
    """Distinct orders, units and revenue per month and category, using a static catalog.

    Each order appears in exactly one micro-batch, so even the distinct counts are additive. A
    late-arriving order updates the month it was placed in.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        categories: DataFrame,
    ):
        super().__init__(
            MergedTable(spark, folder, ["month", "category_id"], self._add_up)
        )
        self.products = products
        self.categories = categories

    def track(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_orders(stream, "user_id", "timestamp", "items")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        month = format_year_month(col("timestamp")).alias("month")
        return with_categories(
            category_orders(batch_df, self.products, month), self.categories
        )

    @staticmethod
    def _add_up(monthly_totals: DataFrame) -> DataFrame:
        return monthly_totals.groupBy("month", "category_id", "category_name").agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("order_count", "items_sold", "revenue")
            )
        )
