"""Queries for revenue by payment method, month, category and product, and for dashboard KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dashboard, funnel, sales
from tillroll.operators.customers import customer_totals
from tillroll.queries.common import (
    WITH_CURRENT_ROWS,
    result,
    sql_half_even,
    sql_half_up,
)
from tillroll.shop import open_shop


def revenue_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and revenue by payment method."""
    return result(
        sales.revenue_by_payment_method(open_shop(spark, folder).transactions)
    )


REVENUE_BY_PAYMENT_METHOD_SQL = f"""{WITH_CURRENT_ROWS}
SELECT payment_method, count(*) AS transaction_count, sum(total)::DOUBLE AS total_revenue,
       {sql_half_up("sum(total)", "count(total)", 2)} AS avg_transaction
FROM transactions GROUP BY payment_method
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and revenue by calendar month."""
    return result(sales.monthly_revenue(open_shop(spark, folder).transactions))


MONTHLY_REVENUE_SQL = f"""{WITH_CURRENT_ROWS}
SELECT year("timestamp")::INT AS transaction_year, month("timestamp")::INT AS transaction_month,
       count(*) AS transactions, sum(total)::DOUBLE AS revenue,
       {sql_half_up("sum(total)", "count(total)", 2)} AS avg_order
FROM transactions GROUP BY 1, 2
"""


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled monthly revenue series and the growth from first to last month."""
    return result(sales.monthly_revenue_trend(open_shop(spark, folder).transactions))


MONTHLY_REVENUE_TREND_SQL = f"""{WITH_CURRENT_ROWS}, months AS (
    SELECT strftime("timestamp", '%Y-%m') AS month, strftime("timestamp", '%m/%y') AS label,
           count(*) AS transactions, coalesce(sum(total), 0) AS amount,
           {sql_half_even("sum(total)", "count(total)", 2)} AS avg_order
    FROM transactions GROUP BY 1, 2
), ends AS (
    SELECT max(month) AS last_month, nullif(arg_min(amount, month), 0) AS base
    FROM months HAVING count(month) > 1
)
SELECT month, label, transactions, amount::DOUBLE AS revenue, avg_order,
       {sql_half_even("100 * (amount - base)", "base", 1)} AS growth_pct,
       CASE WHEN (amount - base) / base >= 0 THEN 'Growth'
            WHEN base IS NOT NULL THEN 'Decline' END AS trend
FROM months LEFT JOIN ends ON month = last_month
"""


def discount_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, basket size and revenue by applied discount rate."""
    return result(sales.discount_performance(open_shop(spark, folder).transactions))


DISCOUNT_PERFORMANCE_SQL = f"""{WITH_CURRENT_ROWS}
SELECT if(subtotal > 0, {sql_half_even("100 * discount", "subtotal", 0)}, NULL)::BIGINT
           AS discount_percent,
       count(*) AS orders, avg(coalesce(len(items), 0)) AS avg_lines,
       avg(coalesce(list_sum([item.quantity FOR item IN items]), 0)) AS avg_units,
       coalesce(sum(subtotal), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(discount), 0)::DOUBLE AS discounts, coalesce(sum(total), 0)::DOUBLE AS revenue,
       avg(total) AS avg_order_value
FROM transactions GROUP BY 1
"""


def category_performance(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return the top categories by revenue, with distinct order counts and units sold."""
    shop = open_shop(spark, folder)
    return result(sales.category_performance(shop.transactions, shop.products, limit))


CATEGORY_PERFORMANCE_SQL = f"""{WITH_CURRENT_ROWS}
SELECT category_id, count(DISTINCT transaction_id) AS order_count,
       sum(quantity)::BIGINT AS items_sold, sum(subtotal)::DOUBLE AS revenue
FROM lines JOIN products USING (product_id)
GROUP BY category_id ORDER BY revenue DESC, category_id LIMIT 10
"""


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by revenue, with name, units and line item count, plus a grand total."""
    shop = open_shop(spark, folder)
    product_sales_df = sales.product_sales(shop.transactions)
    return result(
        sales.revenue_by_category(product_sales_df, shop.products, shop.categories)
    )


REVENUE_BY_CATEGORY_SQL = f"""{WITH_CURRENT_ROWS}, sold AS (
    SELECT category_id, c.name, coalesce(sum(subtotal), 0) AS revenue,
           coalesce(sum(quantity), 0) AS units, count(*) AS entries
    FROM lines JOIN products USING (product_id) JOIN shop_categories c USING (category_id)
    GROUP BY 1, 2
)
SELECT category_id, name AS category_name,
       row_number() OVER (ORDER BY revenue DESC, category_id)::INT AS rank,
       revenue::DOUBLE AS total_revenue, units::BIGINT AS total_items_sold,
       entries AS number_of_transactions
FROM sold
UNION ALL
SELECT NULL, 'TOTAL', NULL, coalesce(sum(revenue), 0)::DOUBLE, NULL, NULL FROM sold
"""


def top_categories_by_name(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return the top category names by revenue, with truncated display labels."""
    shop = open_shop(spark, folder)
    product_sales_df = sales.product_sales(shop.transactions)
    return result(
        sales.top_categories_by_name(
            product_sales_df, shop.products, shop.categories, limit
        )
    )


TOP_CATEGORIES_BY_NAME_SQL = f"""{WITH_CURRENT_ROWS}
SELECT row_number() OVER (ORDER BY coalesce(sum(subtotal), 0) DESC, c.name)::INT AS rank,
       c.name AS category_name, if(length(c.name) > 20, c.name[:20] || '...', c.name) AS label,
       coalesce(sum(subtotal), 0)::DOUBLE AS revenue, count(*) AS orders
FROM lines JOIN products USING (product_id) JOIN shop_categories c USING (category_id)
GROUP BY c.name QUALIFY rank <= 10
"""


def top_selling_products(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return the top products by units sold, with product details and truncated display labels."""
    shop = open_shop(spark, folder)
    product_sales_df = sales.product_sales(shop.transactions)
    return result(sales.top_selling_products(product_sales_df, shop.products, limit))


TOP_SELLING_PRODUCTS_SQL = f"""{WITH_CURRENT_ROWS}, best AS (
    SELECT product_id, coalesce(sum(quantity), 0) AS units, coalesce(sum(subtotal), 0) AS revenue,
           count(*) AS entries
    FROM lines GROUP BY product_id ORDER BY units DESC, product_id LIMIT 10
)
SELECT product_id, row_number() OVER (ORDER BY units DESC, product_id)::INT AS rank,
       name AS product_name, if(length(name) > 18, name[:18] || '...', name) AS label,
       category_id, units::BIGINT AS total_quantity_sold, revenue::DOUBLE AS total_revenue,
       entries AS number_of_orders
FROM best JOIN products USING (product_id)
"""


def business_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve revenue, user, product and engagement KPIs, even with no sessions."""
    shop = open_shop(spark, folder)
    spend_df = customer_totals(shop.transactions)
    traffic_df = funnel.aggregate_traffic(shop.session_rows)
    return result(
        dashboard.business_dashboard(spend_df, shop.users, shop.products, traffic_df)
    )


BUSINESS_DASHBOARD_SQL = f"""{WITH_CURRENT_ROWS}, engagement AS (
    SELECT count(*) AS visits, count(*) FILTER (conversion_status = 'converted') AS converted,
           sum(duration_seconds) AS length
    FROM session_rows
)
SELECT coalesce(sum(total), 0)::DOUBLE AS total_revenue, count(*) AS total_transactions,
       {sql_half_even("sum(total)", "count(total)", 2)} AS avg_order_value,
       coalesce(sum(discount), 0)::DOUBLE AS total_discount,
       (SELECT count(*) FROM users) AS total_users, count(DISTINCT user_id) AS unique_customers,
       (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FROM products WHERE is_active) AS active_products,
       (SELECT visits FROM engagement) AS total_sessions,
       (SELECT converted FROM engagement) AS converted_sessions,
       (SELECT coalesce({sql_half_even("100 * converted", "visits", 2)}, 0) FROM engagement)
           AS conversion_rate,
       (SELECT coalesce({sql_half_even("length", "visits", 0)}, 0)::BIGINT FROM engagement)
           AS avg_session_seconds
FROM transactions
"""
