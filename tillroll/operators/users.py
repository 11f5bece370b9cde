"""Cohort, regional and profile reports for registered users.

Users, transactions, sessions and products must be deduplicated. Activity is aggregated per user
before joining to the user table, so a high-volume shared account does not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    struct,
    when,
)

from tillroll.functions.numbers import RoundingMode, rounded_ratio, sum_or_zero
from tillroll.functions.times import month_index, format_year_month
from tillroll.operators.customers import customer_totals
from tillroll.operators.lines import transaction_items, with_products
from tillroll.plans.totals import DEPTH, aggregate_with_totals
from tillroll.vocabulary import is_converted

_LOCATION_COLUMNS = ("country", "state", "city")


def users_with_transactions(users: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join users to their ``customer_totals``, filling in zeros for users without orders."""
    joined = users.join(customers, "user_id", "left")
    return joined.fillna(0, ["order_count", "priced_orders", "total_spent"])


def with_cohort(users: DataFrame) -> DataFrame:
    """Add ``cohort_month``, the month of registration."""
    return users.withColumn("cohort_month", format_year_month(col("registration_date")))


def cohort_spending(users: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute size, buyers and spend per registration cohort.

    Monetary columns are null for cohorts without priced orders.
    """
    total_spent = F.sum("total_spent")
    priced_orders = F.sum("priced_orders")
    members = users_with_transactions(with_cohort(users), customers)
    cohorts = members.groupBy("cohort_month").agg(
        count("user_id").alias("users_in_cohort"),
        count_if(col("order_count") > 0).alias("users_who_purchased"),
        F.sum("order_count").alias("total_transactions"),
        when(priced_orders > 0, total_spent).alias("total_revenue"),
        rounded_ratio(total_spent, priced_orders, 2, RoundingMode.UP).alias(
            "avg_order_value"
        ),
    )
    return cohorts.orderBy(asc_nulls_last("cohort_month"))


def cohort_retention(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute buyers, retention and revenue per cohort by calendar months since registration."""
    members = with_cohort(users.dropna(subset=["user_id", "registration_date"]))
    cohort_sizes = members.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    user_months = (
        transactions.dropna(subset=["timestamp"])
        .groupBy("user_id", month_index(col("timestamp")).alias("month"))
        .agg(F.sum("total").alias("spent"))
    )
    months_since = col("month") - month_index(col("registration_date"))
    activity = (
        user_months.join(members, "user_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("buyers"), sum_or_zero("spent").alias("revenue"))
    )
    running_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "buyers",
        (col("buyers") / col("cohort_size")).alias("retention"),
        "revenue",
        F.sum("revenue").over(running_window).alias("cumulative_revenue"),
    )


def regional_revenue_rollup(users: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up users, buyers, orders and revenue by city, state and country, with a grand total."""
    rollup = aggregate_with_totals(
        users_with_transactions(users.dropna(subset=["user_id"]), customers),
        [_LOCATION_COLUMNS[:depth] for depth in range(len(_LOCATION_COLUMNS), 0, -1)],
        count("user_id").alias("users"),
        count_if(col("order_count") > 0).alias("buyers"),
        sum_or_zero("order_count").alias("transactions"),
        sum_or_zero("total_spent").alias("revenue"),
    )
    level = get(lit(["all", *_LOCATION_COLUMNS]), col(DEPTH))
    return rollup.select(level.alias("level"), "*").drop(DEPTH)


def customer_profiles(
    users: DataFrame, transactions: DataFrame, sessions: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a profile per registered user: orders, sessions, most used device and top category."""
    registered = users.dropna(subset=["user_id"])
    profiles = (
        users_with_transactions(registered, customer_totals(transactions))
        .join(_aggregate_session_stats(sessions), "user_id", "left")
        .join(_get_top_categories(transactions, products), "user_id", "left")
    )
    return profiles.fillna(0, ["session_count", "converted_sessions"]).select(
        "user_id",
        "state",
        "order_count",
        "total_spent",
        "last_purchase",
        "session_count",
        "converted_sessions",
        "last_visit",
        "main_device",
        "top_category",
    )


def _aggregate_session_stats(sessions: DataFrame) -> DataFrame:
    device_stats = sessions.groupBy("user_id", "device_type").agg(
        count("*").alias("visits"),
        count_if(is_converted()).alias("conversions"),
        F.max("start_time").alias("last_visit"),
    )
    return device_stats.groupBy("user_id").agg(
        F.sum("visits").alias("session_count"),
        F.sum("conversions").alias("converted_sessions"),
        F.max("last_visit").alias("last_visit"),
        _top_label("device_type", by="visits").alias("main_device"),
    )


def _get_top_categories(transactions: DataFrame, products: DataFrame) -> DataFrame:
    lines = with_products(transaction_items(transactions), products)
    spend = lines.groupBy("user_id", "category_id").agg(
        sum_or_zero("subtotal").alias("spent")
    )
    return spend.groupBy("user_id").agg(
        _top_label("category_id", by="spent").alias("top_category")
    )


def _top_label(label: str, by: str) -> Column:
    """Aggregate to the non-null label with the highest ``by``, breaking ties by lowest label."""
    sort_key = struct(-col(by), col(label))
    return min_by(label, when(col(label).isNotNull(), sort_key))
