"""Cluster products, users and transactions to reduce the data scanned by common lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, lit

from tillroll.concurrency import map_concurrently
from tillroll.plans.totals import union_by_name
from tillroll.shop import Shop
from tillroll.sources import layouts
from tillroll.sources.outputs import publish, read_output

LAYOUTS = (layouts.PRODUCTS, layouts.USERS, layouts.TRANSACTIONS)
_PRODUCT_LOOKUP = "transactions_by_product"


def run(shop: Shop, output_folder: str) -> DataFrame:
    """Publish the three tables and a product lookup table, and return per-slice statistics."""
    spark = shop.spark
    with publish(spark, output_folder) as output:

        def write_table(layout: layouts.TableLayout) -> DataFrame:
            layouts.write_clustered(shop.current(layout.entity), output.folder, layout)
            return layouts.read_clustered(spark, output.folder, layout)

        written = dict(zip(LAYOUTS, map_concurrently(spark, write_table, LAYOUTS)))
        output.write(
            _PRODUCT_LOOKUP, _build_product_lookup(written[layouts.TRANSACTIONS])
        )
    return union_by_name(
        _summarize_slices(df, layout) for layout, df in written.items()
    )


def find_transactions_by_product(
    spark: SparkSession, output_folder: str, product_id: str
) -> DataFrame:
    """Return the ID and ``slice`` of every transaction that contains the product."""
    lookup = read_output(spark, output_folder, _PRODUCT_LOOKUP)
    return lookup.filter(col("product_id") == product_id).drop("product_id")


def _build_product_lookup(transactions: DataFrame) -> DataFrame:
    lookup = transactions.select(
        explode(array_distinct("items.product_id")).alias("product_id"),
        layouts.TRANSACTIONS.slice().alias("slice"),
        "transaction_id",
    )
    return lookup.dropna(subset=["product_id"]).orderBy(lookup.columns)


def _summarize_slices(df: DataFrame, layout: layouts.TableLayout) -> DataFrame:
    table_name = lit(layout.entity.name).alias("table_name")
    return df.groupBy(table_name, layout.slice().alias("slice")).agg(
        count("*").alias("row_count"),
        F.min(layout.entity.key).alias("min_id"),
        F.max(layout.entity.key).alias("max_id"),
    )
