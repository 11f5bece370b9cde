"""The twelve business dashboard KPIs. Every function returns exactly one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from tillroll.functions.numbers import percentage, rounded_ratio, sum_or_zero
from tillroll.operators.funnel import sessions_where
from tillroll.plans.totals import cross_join_all
from tillroll.vocabulary import is_converted

KPI_COLUMNS = (
    "total_revenue",
    "total_transactions",
    "avg_order_value",
    "total_discount",
    "total_users",
    "unique_customers",
    "total_products",
    "active_products",
    "total_sessions",
    "converted_sessions",
    "conversion_rate",
    "avg_session_seconds",
)


def revenue_kpis(customers: DataFrame) -> DataFrame:
    """Compute revenue, order, discount and identified customer KPIs from ``customer_totals``."""
    return customers.agg(
        sum_or_zero("total_spent").alias("total_revenue"),
        sum_or_zero("order_count").alias("total_transactions"),
        rounded_ratio(F.sum("total_spent"), F.sum("priced_orders"), 2).alias(
            "avg_order_value"
        ),
        sum_or_zero("total_discount").alias("total_discount"),
        count("user_id").alias("unique_customers"),
    )


def customer_catalog_kpis(users: DataFrame, products: DataFrame) -> DataFrame:
    """Count registered users, products and active products."""
    return cross_join_all(
        users.agg(count("*").alias("total_users")),
        products.agg(
            count("*").alias("total_products"),
            count_if("is_active").alias("active_products"),
        ),
    )


def engagement_kpis(traffic: DataFrame) -> DataFrame:
    """Compute session count, conversions, conversion rate and mean session duration.

    All are 0 if there are no sessions. A null duration counts as 0 seconds.
    """
    session_count = sum_or_zero("sessions")
    conversions = sessions_where(is_converted())
    mean_seconds = rounded_ratio(F.sum("seconds"), session_count, 0).cast("long")
    return traffic.agg(
        session_count.alias("total_sessions"),
        conversions.alias("converted_sessions"),
        zeroifnull(percentage(conversions, session_count, 2)).alias("conversion_rate"),
        zeroifnull(mean_seconds).alias("avg_session_seconds"),
    )


def business_dashboard(
    customers: DataFrame, users: DataFrame, products: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Combine all twelve KPIs into a single row."""
    return cross_join_all(
        revenue_kpis(customers),
        customer_catalog_kpis(users, products),
        engagement_kpis(traffic),
    ).select(*KPI_COLUMNS)
