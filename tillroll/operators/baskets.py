"""Market basket analysis: products that co-occur in the same order.

Transactions must be deduplicated. Quantities, order status and the catalog are ignored unless a
function documents otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_remove, col, explode, size

from tillroll.operators.catalog import is_sellable
from tillroll.plans.pairs import generate_member_pairs, get_top_partners
from tillroll.plans.ranking import order_by_measure_desc, add_row_numbers

# Default target product for recommendation reports.
FEATURED_PRODUCT = "prod_00001"


def multi_product_baskets(transactions: DataFrame) -> DataFrame:
    """Return orders with more than one line, with the lines' product IDs in ``products``."""
    product_ids = col("items.product_id").alias("products")
    baskets = transactions.select("transaction_id", "timestamp", product_ids)
    return baskets.filter(size("products") > 1)


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Return the co-occurrence count and last purchase time per ``product_a < product_b`` pair.

    Pairs of lines are counted, so an order of A, A and B counts (A, B) twice.
    """
    return (
        generate_member_pairs(_baskets_to_groups(baskets))
        .groupBy(col("a").alias("product_a"), col("b").alias("product_b"))
        .agg(
            F.sum("times").alias("co_occurrence_count"),
            F.max("timestamp").alias("last_bought"),
        )
    )


def recommend_for_product(
    baskets: DataFrame, product_id: str, limit: int = 5
) -> DataFrame:
    """Return the products most often bought with ``product_id``, without generating other pairs.

    Baskets may contain duplicates: only those containing the product are shuffled to deduplicate.
    """
    target_line_count = size("products") - size(array_remove("products", product_id))
    matching_baskets = baskets.filter(array_contains("products", product_id))
    co_occurrences = (
        matching_baskets.select("transaction_id", "products")
        .distinct()
        .withColumn("times", target_line_count)
        .select("times", explode("products").alias("recommended_product"))
        .filter(col("recommended_product") != product_id)
        .groupBy("recommended_product")
        .agg(F.sum("times").alias("co_occurrence_count"))
    )
    sort_order = order_by_measure_desc("co_occurrence_count", "recommended_product")
    ranked = add_row_numbers(
        co_occurrences.orderBy(sort_order).limit(limit), sort_order
    )
    return ranked.select("recommended_product", "rank", "co_occurrence_count")


def recommendations_per_product(
    baskets: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top co-occurring sellable products for every product in the baskets."""
    sellable = products.filter(is_sellable()).select(col("product_id").alias("partner"))
    return get_top_partners(_baskets_to_groups(baskets), sellable, limit).select(
        col("member").alias("product_id"),
        "rank",
        col("partner").alias("recommended_product"),
        col("count").alias("co_occurrence_count"),
    )


def _baskets_to_groups(baskets: DataFrame) -> DataFrame:
    return baskets.withColumnsRenamed(
        {"transaction_id": "group", "products": "members"}
    )
