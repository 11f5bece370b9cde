"""Queries that profile, clean and flatten the entity tables and expose them as SQL views."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from tillroll import schemas
from tillroll.jobs import data_profile
from tillroll.operators import cleaning, lines
from tillroll.operators.views import register_views
from tillroll.plans.totals import union_by_name
from tillroll.queries.common import WITH_CURRENT_ROWS, result
from tillroll.shop import open_shop
from tillroll.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

_ALL_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{entity.name}' AS table_name, {entity.key} AS key_value FROM shop_{entity.name}"
    for entity in schemas.ENTITIES
)


def data_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every field of the five raw entities for missing values and data quality issues."""
    return data_profile.run(
        open_shop(spark, folder), create_scratch_dir(spark, "profile")
    )


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw row count of each entity table."""
    shop = open_shop(spark, folder)
    return cleaning.table_counts(
        {entity: shop.raw(entity) for entity in schemas.ENTITIES}
    )


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{entity.name}' AS table_name, count(*) AS row_count FROM shop_{entity.name}"
    for entity in schemas.ENTITIES
)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find key values that violate uniqueness in each raw entity table."""
    shop = open_shop(spark, folder)
    return union_by_name(
        cleaning.duplicate_keys(shop.raw(entity), entity.key).select(
            lit(entity.name).alias("table_name"), "*"
        )
        for entity in schemas.ENTITIES
    )


DUPLICATE_KEYS_SQL = f"""
SELECT table_name, key_value, count(*) AS row_count
FROM ({_ALL_KEYS_SQL}) GROUP BY ALL HAVING count(*) > 1
"""


def null_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count cleaned users with a null ID: 0 or 1, since null keys deduplicate to one row."""
    return cleaning.null_key_count(open_shop(spark, folder).users, "user_id")


NULL_KEY_COUNT_SQL = f"""{WITH_CURRENT_ROWS}
SELECT count(*) AS null_keys FROM users WHERE user_id IS NULL
"""


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per user, with timestamps cast to dates and location flattened."""
    users_df = open_shop(spark, folder).users
    log.info(
        "users without an id: %d",
        cleaning.null_key_count(users_df, "user_id").first()[0],
    )
    return result(users_df, "user_id registration_date last_active city state country")


CLEAN_USERS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT user_id, registration_date::DATE AS registration_date, last_active::DATE AS last_active,
       geo_data.city, geo_data.state, geo_data.country
FROM users
"""


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per product, imputing missing prices with the mean price."""
    return result(
        cleaning.impute_mean_price(open_shop(spark, folder).products),
        "product_id name category_id base_price price_filled current_stock is_active",
    )


CLEAN_PRODUCTS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT product_id, name, category_id,
       coalesce(p.base_price::DOUBLE, avg(p.base_price) OVER ()) AS base_price,
       p.base_price IS NULL AND count(p.base_price) OVER () > 0 AS price_filled,
       current_stock, is_active
FROM products p
"""


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated transactions with date, month and year columns for reporting."""
    return result(
        open_shop(spark, folder).transactions.withColumn(
            "line_count", array_size("items")
        ),
        "transaction_id session_id user_id subtotal discount total payment_method status "
        "line_count transaction_date transaction_month transaction_year",
    )


CLEAN_TRANSACTIONS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT transaction_id, session_id, user_id, subtotal::DOUBLE AS subtotal,
       discount::DOUBLE AS discount, total::DOUBLE AS total, payment_method, status,
       len(items)::INT AS line_count, "timestamp"::DATE AS transaction_date,
       month("timestamp")::INT AS transaction_month, year("timestamp")::INT AS transaction_year
FROM transactions
"""


def clean_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per session ID, with its date and flattened device columns."""
    return result(
        open_shop(spark, folder).sessions,
        "session_id user_id session_date duration_seconds device_type device_os device_browser "
        "conversion_status referrer",
    )


CLEAN_SESSIONS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT session_id, user_id, start_time::DATE AS session_date, duration_seconds,
       device_profile.type AS device_type, device_profile.os AS device_os,
       device_profile.browser AS device_browser, conversion_status, referrer
FROM sessions
"""


def transaction_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode transactions into one row per order line."""
    return result(lines.transaction_items(open_shop(spark, folder).transactions))


TRANSACTION_ITEMS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, subtotal::DOUBLE AS subtotal) FROM lines
"""


def items_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join order lines to products, without requiring a matching category."""
    shop = open_shop(spark, folder)
    return result(
        lines.with_products(lines.transaction_items(shop.transactions), shop.products),
        "transaction_id line_no product_id product_name category_id quantity subtotal",
    )


ITEMS_WITH_PRODUCTS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT transaction_id, line_no, product_id, name AS product_name, category_id, quantity,
       subtotal::DOUBLE AS subtotal
FROM lines JOIN products USING (product_id)
"""


def order_lines_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich order lines with product and category details, keeping only lines that match both."""
    shop = open_shop(spark, folder)
    matched_df = lines.with_products(
        lines.transaction_items(shop.transactions), shop.products
    )
    return result(
        lines.with_categories(matched_df, shop.categories),
        "transaction_id line_no user_id product_id product_name category_id category_name "
        "quantity unit_price subtotal",
    )


ORDER_LINES_ENRICHED_SQL = f"""{WITH_CURRENT_ROWS}
SELECT transaction_id, line_no, user_id, product_id, p.name AS product_name, category_id,
       c.name AS category_name, quantity, unit_price::DOUBLE AS unit_price,
       subtotal::DOUBLE AS subtotal
FROM lines JOIN products p USING (product_id) JOIN shop_categories c USING (category_id)
"""

# Example ad hoc query: sales by registration cohort, device type and product category.
_COHORT_SALES_BY_DEVICE = """
SELECT u.cohort_month, s.device_type, p.category_id,
       count(DISTINCT i.transaction_id) AS orders, sum(i.item.subtotal) AS revenue
FROM transaction_items i
JOIN transactions t ON t.transaction_id = i.transaction_id
JOIN sessions s ON s.session_id = t.session_id
JOIN users_cohort u ON u.user_id = i.user_id
JOIN products p ON p.product_id = i.product_id
WHERE s.conversion_status = :status
GROUP BY ALL
"""


def adhoc_sql_over_views(
    spark: SparkSession,
    folder: str,
    statement: str = _COHORT_SALES_BY_DEVICE,
    parameters: dict | None = None,
) -> DataFrame:
    """Run a SQL statement with named parameters against views of the cleaned data."""
    shop = open_shop(spark, folder)
    register_views(shop.users, shop.products, shop.transactions, shop.sessions_for_sql)
    return result(spark.sql(statement, parameters or {"status": "converted"}))


ADHOC_SQL_OVER_VIEWS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT strftime(u.registration_date, '%Y-%m') AS cohort_month,
       s.device_profile.type AS device_type, p.category_id,
       count(DISTINCT transaction_id) AS orders, sum(l.subtotal)::DOUBLE AS revenue
FROM lines l JOIN transactions USING (transaction_id) JOIN sessions s USING (session_id)
JOIN users u ON u.user_id = l.user_id JOIN products p USING (product_id)
WHERE s.conversion_status = 'converted'
GROUP BY ALL
"""
