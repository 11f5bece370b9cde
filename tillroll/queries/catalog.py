"""Product pricing and availability queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import catalog
from tillroll.queries.common import WITH_CURRENT_ROWS, result, sql_half_even
from tillroll.shop import open_shop

_WITH_PRICES = f"""{WITH_CURRENT_ROWS}, prices AS (
    SELECT product_id, place, entry.price, entry.date AS since
    FROM (SELECT product_id, unnest(price_history) AS entry,
                 generate_subscripts(price_history, 1) AS place FROM products)
    WHERE entry.price IS NOT NULL AND entry.date IS NOT NULL
)"""


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price in each product's price history and flag outdated base prices."""
    return result(catalog.current_prices(open_shop(spark, folder).products))


CURRENT_PRICES_SQL = f"""{_WITH_PRICES}
SELECT product_id, price::DOUBLE AS current_price, since AS price_since,
       min(since) OVER (PARTITION BY product_id) AS first_priced,
       count(since) OVER (PARTITION BY product_id)::INT AS price_points,
       price IS NOT NULL AND base_price IS DISTINCT FROM price AS outdated
FROM products LEFT JOIN prices USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY since DESC, place DESC) = 1
"""


def available_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return active, in-stock products with their category."""
    shop = open_shop(spark, folder)
    return result(catalog.available_products(shop.products, shop.categories))


AVAILABLE_PRODUCTS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT product_id, p.name, base_price::DOUBLE AS base_price, current_stock, category_id,
       c.name AS category_name
FROM products p LEFT JOIN shop_categories c USING (category_id)
WHERE is_active AND current_stock > 0
"""


def price_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each order line's unit price with the list price as of the purchase time."""
    shop = open_shop(spark, folder)
    return result(catalog.price_at_purchase(shop.transactions, shop.products))


PRICE_AT_PURCHASE_SQL = f"""{_WITH_PRICES}
SELECT transaction_id, line_no, l.product_id, l.unit_price::DOUBLE AS unit_price,
       price::DOUBLE AS list_price,
       ((l.unit_price - price)::DECIMAL(28,2) * quantity)::DOUBLE AS overcharge
FROM lines l LEFT JOIN prices p ON p.product_id = l.product_id AND since <= "timestamp"
QUALIFY row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY since DESC, place DESC) = 1
"""


def sales_by_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute units sold per day for each product and list price period."""
    shop = open_shop(spark, folder)
    return result(catalog.sales_by_list_price(shop.transactions, shop.products))


SALES_BY_LIST_PRICE_SQL = f"""{_WITH_PRICES}, periods AS (
    SELECT *, lead(since) OVER (PARTITION BY product_id ORDER BY since, place) AS until FROM prices
), observed AS (
    SELECT *, date_diff('microsecond', greatest(since, opened), least(until, closed)) / 864e8
               AS days
    FROM periods,
         (SELECT min("timestamp") AS opened, max("timestamp") AS closed FROM transactions)
    WHERE opened IS NOT NULL AND days > 0
)
SELECT p.product_id, since AS price_since, price::DOUBLE AS list_price, days,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(subtotal), 0)::DOUBLE AS revenue,
       units / days AS units_per_day
FROM observed p LEFT JOIN lines l ON l.product_id = p.product_id AND "timestamp" >= since
     AND "timestamp" < coalesce(until, 'infinity')
GROUP BY 1, 2, 3, 4
"""


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate days of stock cover for each active product from the last four weeks of sales."""
    shop = open_shop(spark, folder)
    return result(catalog.stock_cover(shop.transactions, shop.products))


STOCK_COVER_SQL = f"""{WITH_CURRENT_ROWS}, recent AS (
    SELECT product_id, sum(quantity)::BIGINT AS recent_units FROM lines
    WHERE "timestamp"::DATE > (SELECT max("timestamp")::DATE - 28 FROM transactions)
    GROUP BY product_id HAVING sum(quantity) > 0
)
SELECT product_id, name, current_stock, coalesce(recent_units, 0) AS recent_units,
       {sql_half_even("greatest(current_stock, 0)::BIGINT * 28", "recent_units", 1)}
           AS days_of_cover
FROM products LEFT JOIN recent USING (product_id) WHERE is_active
"""
