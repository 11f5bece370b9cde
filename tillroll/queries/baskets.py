"""Market basket and product affinity queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from tillroll.jobs import bought_together
from tillroll.operators import affinity, baskets
from tillroll.queries.common import WITH_CURRENT_ROWS, result
from tillroll.schemas import TRANSACTIONS
from tillroll.shop import open_shop
from tillroll.sources.scratch import create_scratch_dir

WITH_PAIRS = f"""{WITH_CURRENT_ROWS}, pairs AS MATERIALIZED (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS line_pairs,
           count(DISTINCT transaction_id) AS orders, max(x."timestamp") AS last_bought
    FROM lines x JOIN lines y USING (transaction_id)
    WHERE x.product_id <> y.product_id GROUP BY 1, 2
)"""


def _load_raw_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.multi_product_baskets(open_shop(spark, folder).raw(TRANSACTIONS))


def multi_product_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with more than one line, listing their product IDs in line order."""
    products_col = array_join("products", ",", "?").alias("products")
    deduped_df = _load_raw_baskets(spark, folder).distinct()
    return deduped_df.select(
        "transaction_id", size("products").alias("line_count"), products_col
    )


MULTI_PRODUCT_BASKETS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT transaction_id, count(*)::INT AS line_count,
       string_agg(coalesce(product_id, '?'), ',' ORDER BY line_no) AS products
FROM lines GROUP BY transaction_id HAVING count(*) > 1
"""


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count product pair co-occurrences within orders. Also writes and counts the baskets."""
    transactions_df = open_shop(spark, folder).transactions
    pairs_df = bought_together.run(
        transactions_df, create_scratch_dir(spark, "bought-together")
    )
    return result(pairs_df, "product_a product_b co_occurrence_count")


PRODUCT_PAIRS_SQL = f"""{WITH_PAIRS}
SELECT a AS product_a, b AS product_b, line_pairs AS co_occurrence_count FROM pairs WHERE a < b
"""


def recommend_for_product(
    spark: SparkSession,
    folder: str,
    product_id: str = baskets.FEATURED_PRODUCT,
    limit: int = 5,
) -> DataFrame:
    """Return the products most often purchased with the given product."""
    return baskets.recommend_for_product(
        _load_raw_baskets(spark, folder), product_id, limit
    )


RECOMMEND_FOR_PRODUCT_SQL = f"""{WITH_PAIRS}
SELECT b AS recommended_product, row_number() OVER (ORDER BY line_pairs DESC, b)::INT AS rank,
       line_pairs AS co_occurrence_count
FROM pairs WHERE a = '{baskets.FEATURED_PRODUCT}' QUALIFY rank <= 5
"""


def recommendations_per_product(
    spark: SparkSession, folder: str, limit: int = 5
) -> DataFrame:
    """Return the top active, in-stock recommendations for each product."""
    deduped_df = _load_raw_baskets(spark, folder).distinct()
    return baskets.recommendations_per_product(
        deduped_df, open_shop(spark, folder).products, limit
    )


RECOMMENDATIONS_PER_PRODUCT_SQL = f"""{WITH_PAIRS}
SELECT a AS product_id,
       row_number() OVER (PARTITION BY a ORDER BY line_pairs DESC, b)::INT AS rank,
       b AS recommended_product, line_pairs AS co_occurrence_count
FROM pairs WHERE b IN (SELECT p.product_id FROM products p WHERE is_active AND current_stock > 0)
QUALIFY rank <= 5
"""


def copurchase_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of products linked by repeated co-purchases."""
    return affinity.copurchase_components(open_shop(spark, folder).transactions)


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute centrality in the co-purchase graph to identify anchor products for promotions."""
    return affinity.product_centrality(open_shop(spark, folder).transactions)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four products with a minimum support of three orders."""
    return affinity.frequent_product_sets(open_shop(spark, folder).transactions)


def _sql_extend_itemsets(itemsets_table: str) -> str:
    return f"""
    SELECT transaction_id, s.ids || one.ids AS ids,
           count(*) OVER (PARTITION BY s.ids, one.ids) AS baskets
    FROM {itemsets_table} s JOIN singles one USING (transaction_id)
    WHERE s.ids[-1] < one.ids[1] QUALIFY count(*) OVER (PARTITION BY s.ids, one.ids) >= 3"""


FREQUENT_PRODUCT_SETS_SQL = f"""{WITH_CURRENT_ROWS}, singles AS (
    SELECT DISTINCT transaction_id, [product_id] AS ids FROM lines WHERE product_id IS NOT NULL
), twos AS ({_sql_extend_itemsets("singles")}
), threes AS ({_sql_extend_itemsets("twos")}
), fours AS ({_sql_extend_itemsets("threes")})
SELECT DISTINCT array_to_string(ids, ',') AS products, len(ids)::INT AS set_size, baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
"""


def similar_products_by_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of the sessions that viewed them."""
    return affinity.similar_products_by_viewers(open_shop(spark, folder).sessions)


SIMILAR_PRODUCTS_BY_VIEWERS_SQL = f"""{WITH_CURRENT_ROWS}, seen AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS audience
    FROM (SELECT DISTINCT session_id, unnest(viewed_products) AS product FROM sessions)
    QUALIFY audience >= 5
)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS shared_sessions,
       count(*) / (x.audience + y.audience - count(*)) AS similarity
FROM seen x JOIN seen y USING (session_id) WHERE x.product < y.product
GROUP BY x.product, y.product, x.audience, y.audience
HAVING 5 * count(*) >= x.audience + y.audience - count(*)
"""
