"""Customer spend, purchase frequency, lifetime value, cohort and regional queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, estimates, loyalty, users
from tillroll.queries.common import (
    WITH_CURRENT_ROWS,
    result,
    sql_half_even,
    sql_half_up,
)
from tillroll.shop import open_shop

WITH_LIFETIME_VALUES = f"""{WITH_CURRENT_ROWS}, valued AS (
    SELECT *, {sql_half_even("spent * orders", "priced", 2)} AS clv_score,
           CASE WHEN priced = 0 THEN 'Bronze'
                WHEN spent * orders >= 1000 * priced THEN 'Platinum'
                WHEN spent * orders >= 500 * priced THEN 'Gold'
                WHEN spent * orders >= 100 * priced THEN 'Silver' ELSE 'Bronze' END AS tier
    FROM customers
)"""

_WITH_SPEND_CUTS = f"""{WITH_CURRENT_ROWS}, cuts AS (
    SELECT n, spends[n * 25 // 100 + 1] AS p25, spends[n * 50 // 100 + 1] AS p50,
           spends[n * 75 // 100 + 1] AS p75, spends[n * 90 // 100 + 1] AS p90
    FROM (SELECT count(*) AS n, list(spent ORDER BY spent) AS spends FROM customers)
)"""


def _load_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_totals(open_shop(spark, folder).transactions)


def top_customers(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the top customers by total spend."""
    return result(customers.top_customers(_load_customer_totals(spark, folder), limit))


TOP_CUSTOMERS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT user_id, count(*) AS total_orders, sum(total)::DOUBLE AS total_spent,
       {sql_half_up("sum(total)", "count(total)", 2)} AS avg_order_value
FROM transactions GROUP BY user_id ORDER BY total_spent DESC, user_id LIMIT 10
"""


def frequency_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers by purchase frequency and append a total row."""
    return result(customers.frequency_segments(_load_customer_totals(spark, folder)))


FREQUENCY_SEGMENTS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT CASE WHEN orders < 2 THEN 'One-time Buyers (1)' WHEN orders < 6 THEN 'Occasional (2-5)'
            WHEN orders < 16 THEN 'Regular (6-15)' WHEN orders < 1000 THEN 'Loyal (16+)'
            ELSE 'Other' END AS segment,
       count(*) AS customer_count, sum(spent)::DOUBLE AS total_revenue,
       {sql_half_even("sum(orders)", "count(*)", 1)} AS avg_purchases_per_customer,
       {sql_half_even("sum(spent)", "count(*)", 2)} AS avg_customer_value
FROM customers GROUP BY segment
UNION ALL
SELECT 'TOTAL', count(*), coalesce(sum(spent), 0)::DOUBLE, NULL, NULL FROM customers
"""


def customer_lifetime_value(
    spark: SparkSession, folder: str, limit: int = 15
) -> DataFrame:
    """Return the top customers by lifetime value, with their tier and first and last purchase."""
    return result(
        customers.customer_lifetime_value(_load_customer_totals(spark, folder), limit)
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""{WITH_LIFETIME_VALUES}
SELECT user_id, orders AS order_count, spent::DOUBLE AS total_spent,
       {sql_half_even("spent", "priced", 2)} AS avg_order_value, clv_score,
       tier AS customer_segment, first_purchase, last_purchase
FROM valued ORDER BY clv_score DESC, user_id LIMIT 15
"""


def clv_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all customers by lifetime value tier."""
    return result(customers.clv_segment_summary(_load_customer_totals(spark, folder)))


CLV_SEGMENT_SUMMARY_SQL = f"""{WITH_LIFETIME_VALUES}
SELECT tier AS segment, count(*) AS customer_count, sum(spent)::DOUBLE AS total_revenue,
       avg(spent::DOUBLE * orders / nullif(priced, 0)) AS avg_clv
FROM valued GROUP BY tier
"""


def spend_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact 25th, 50th, 75th and 90th percentiles of spend per customer."""
    return result(customers.spend_percentiles(_load_customer_totals(spark, folder)))


SPEND_PERCENTILES_SQL = f"""{_WITH_SPEND_CUTS}
SELECT n AS customers, p25::DOUBLE AS p25, p50::DOUBLE AS p50, p75::DOUBLE AS p75,
       p90::DOUBLE AS p90
FROM cuts
"""


def approx_spend_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the spend percentiles with a quantile sketch to avoid a global sort."""
    return estimates.approx_spend_percentiles(_load_customer_totals(spark, folder))


def percentile_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers by spend percentile, with each tier's share of customers and revenue."""
    return result(customers.percentile_segments(_load_customer_totals(spark, folder)))


PERCENTILE_SEGMENTS_SQL = f"""{_WITH_SPEND_CUTS}, tiers AS (
    SELECT CASE WHEN spent >= p90 THEN 'Platinum' WHEN spent >= p75 THEN 'Gold'
                WHEN spent >= p50 THEN 'Silver' ELSE 'Bronze' END AS segment,
           CASE WHEN spent >= p90 THEN p90 WHEN spent >= p75 THEN p75
                WHEN spent >= p50 THEN p50 END AS cut,
           n, count(*) AS members, sum(spent) AS revenue, avg(orders) AS avg_orders,
           (SELECT sum(spent) FROM customers) AS whole
    FROM customers, cuts GROUP BY 1, 2, 3
)
SELECT segment, cut::DOUBLE AS threshold, members AS customer_count,
       revenue::DOUBLE AS total_revenue, avg_orders,
       {sql_half_even("100 * members", "n", 1)} AS customer_pct,
       {sql_half_even("100 * revenue", "whole", 1)} AS revenue_pct
FROM tiers
"""


def users_with_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's order count and total spend, including users with no orders."""
    return result(
        users.users_with_transactions(
            open_shop(spark, folder).users, _load_customer_totals(spark, folder)
        ),
        "user_id registration_date order_count total_spent first_purchase last_purchase",
    )


USERS_WITH_TRANSACTIONS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT user_id, registration_date::DATE AS registration_date, count(transaction_id) AS order_count,
       coalesce(sum(total), 0)::DOUBLE AS total_spent, min("timestamp") AS first_purchase,
       max("timestamp") AS last_purchase
FROM users LEFT JOIN transactions USING (user_id) GROUP BY 1, 2
"""


def cohort_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate user count, buyer count and spend by registration cohort."""
    return result(
        users.cohort_spending(
            open_shop(spark, folder).users, _load_customer_totals(spark, folder)
        )
    )


COHORT_SPENDING_SQL = f"""{WITH_CURRENT_ROWS}
SELECT strftime(registration_date, '%Y-%m') AS cohort_month,
       count(DISTINCT u.user_id) AS users_in_cohort,
       count(DISTINCT t.user_id) AS users_who_purchased,
       count(transaction_id) AS total_transactions, sum(total)::DOUBLE AS total_revenue,
       {sql_half_up("sum(total)", "count(total)", 2)} AS avg_order_value
FROM users u LEFT JOIN transactions t ON t.user_id = u.user_id GROUP BY cohort_month
"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly buyer retention and revenue for each registration cohort."""
    shop = open_shop(spark, folder)
    return result(users.cohort_retention(shop.users, shop.transactions))


COHORT_RETENTION_SQL = f"""{WITH_CURRENT_ROWS}, members AS (
    SELECT user_id, registration_date, strftime(registration_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', registration_date)) AS cohort_size
    FROM users WHERE user_id IS NOT NULL AND registration_date IS NOT NULL
), activity AS (
    SELECT cohort_month, date_diff('month', registration_date, "timestamp")::INT AS months_since,
           cohort_size, count(DISTINCT user_id) AS buyers, coalesce(sum(total), 0) AS amount
    FROM members JOIN transactions USING (user_id) WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
)
SELECT cohort_month, months_since, cohort_size, buyers, buyers / cohort_size AS retention,
       amount::DOUBLE AS revenue,
       sum(amount) OVER (PARTITION BY cohort_month ORDER BY months_since)::DOUBLE
           AS cumulative_revenue
FROM activity
"""


def regional_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up users, buyers and revenue by city, state and country, with a grand total."""
    users_df = open_shop(spark, folder).users
    return result(
        users.regional_revenue_rollup(users_df, _load_customer_totals(spark, folder))
    )


REGIONAL_REVENUE_ROLLUP_SQL = f"""{WITH_CURRENT_ROWS}
SELECT CASE grouping(country, state, city)
            WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, state, city, count(*) AS users, count(orders) AS buyers,
       coalesce(sum(orders), 0)::BIGINT AS transactions, coalesce(sum(spent), 0)::DOUBLE AS revenue
FROM (SELECT user_id, geo_data.* FROM users WHERE user_id IS NOT NULL)
LEFT JOIN customers USING (user_id)
GROUP BY ROLLUP (country, state, city)
"""


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per registered user from orders, sessions and the product catalog."""
    shop = open_shop(spark, folder)
    return result(
        users.customer_profiles(
            shop.users, shop.transactions, shop.sessions, shop.products
        )
    )


CUSTOMER_PROFILES_SQL = f"""{WITH_CURRENT_ROWS}, visits AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (conversion_status = 'converted') AS converted,
           max(start_time) AS last_visit
    FROM sessions GROUP BY user_id
), devices AS (
    SELECT user_id, device_profile.type AS main_device FROM sessions
    WHERE main_device IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, main_device) = 1
), favourites AS (
    SELECT user_id, category_id AS top_category FROM lines JOIN products USING (product_id)
    WHERE category_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY coalesce(sum(subtotal), 0) DESC, category_id) = 1
)
SELECT user_id, geo_data.state, coalesce(orders, 0) AS order_count,
       coalesce(spent, 0)::DOUBLE AS total_spent, last_purchase, coalesce(n, 0) AS session_count,
       coalesce(converted, 0) AS converted_sessions, last_visit, main_device, top_category
FROM users LEFT JOIN customers USING (user_id) LEFT JOIN visits USING (user_id)
LEFT JOIN devices USING (user_id) LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
"""


def repeat_purchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by days since first order (Kaplan-Meier)."""
    return loyalty.repeat_purchase_curve(open_shop(spark, folder).transactions)


REPEAT_PURCHASE_CURVE_SQL = f"""{WITH_CURRENT_ROWS}, buyers AS (
    SELECT list("timestamp"::DATE ORDER BY "timestamp") AS days FROM transactions
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY user_id
), waits AS (
    SELECT (coalesce(days[2], (SELECT max(days[-1]) FROM buyers)) - days[1])::INT AS wait_days,
           count(days[2]) AS returned, count(*) - count(days[2]) AS not_returned
    FROM buyers GROUP BY 1
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (ORDER BY wait_days) AS repeat_share
FROM (SELECT wait_days, (sum(returned + not_returned) OVER (ORDER BY wait_days DESC))::BIGINT
                 AS at_risk, returned, not_returned
      FROM waits)
"""
