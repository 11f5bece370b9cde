"""Time-based matching of sessions and orders: revenue attribution and abandoned cart recovery.

Inputs are raw rows, including duplicates and superseded versions. Joining sessions to orders on
the user would produce a per-user Cartesian product. Instead, both are unioned into one timeline,
which is scanned for each row's nearest match (an as-of join).
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, struct, when

from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.text import first_match
from tillroll.operators.cleaning import latest_version, without_copies
from tillroll.operators.visits import explode_carts
from tillroll.plans.lookup import join_dimension
from tillroll.plans.ordered import NearestValue, scan_in_order
from tillroll.plans.totals import union_by_name
from tillroll.vocabulary import ABANDONED

WEEK = timedelta(days=7)


def revenue_attribution(
    transactions: DataFrame, sessions: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Aggregate order count and revenue by referrer and attribution ``basis``.

    The basis is ``linked`` if the order references a known session, ``last_visit`` if the buyer
    instead started a session within ``lookback`` before the order, and ``none`` otherwise.
    """
    visit_struct = struct("start_time", "referrer")
    latest_sessions = latest_version(sessions, "session_id")
    orders = without_copies(transactions, "transaction_id").select(
        "user_id", "timestamp", "transaction_id", "session_id", "total"
    )
    visits = latest_sessions.dropna(subset=["user_id"]).select(
        "user_id",
        col("start_time").alias("timestamp"),
        "load_seq",
        visit_struct.alias("visit"),
    )
    # Visits have a null transaction ID, so they sort before orders with the same timestamp.
    timeline = scan_in_order(
        union_by_name([orders, visits]),
        keys=["user_id"],
        order=["timestamp", "transaction_id", "load_seq"],
        scans={"last_visit": NearestValue("visit")},
        sized_by=transactions.select("user_id").union(sessions.select("user_id")),
    )
    lookup = latest_sessions.select("session_id", visit_struct.alias("own_visit"))
    candidates = join_dimension(
        timeline.filter(col("visit").isNull()), lookup, ["session_id"], "left"
    )

    is_linked = col("own_visit").isNotNull()
    is_recent = col("last_visit.start_time") >= col("timestamp") - lookback
    basis = first_match(
        [("linked", is_linked), ("last_visit", is_recent)], otherwise="none"
    )
    attributed = when(is_linked, col("own_visit")).when(is_recent, col("last_visit"))
    return candidates.groupBy(
        basis.alias("basis"), attributed["referrer"].alias("referrer")
    ).agg(count("*").alias("transactions"), sum_or_zero("total").alias("revenue"))


def abandoned_cart_recovery(
    sessions: DataFrame, transactions: DataFrame, recovery_window: timedelta = WEEK
) -> DataFrame:
    """Match each abandoned cart item to the same user's next order of that product."""
    abandoned_cart = when(col("conversion_status") == ABANDONED, col("cart_contents"))
    carts = sessions.withColumns(
        {
            "cart_contents": abandoned_cart,
            "timestamp": coalesce("end_time", "start_time"),
        }
    )
    events = _get_abandonment_and_purchase_events(
        latest_version(carts, "session_id"),
        without_copies(transactions, "transaction_id"),
    )
    # Orders have a null session ID here, so they sort before abandonments with the same timestamp.
    timeline = scan_in_order(
        events,
        keys=["user_id", "product_id"],
        order=["timestamp", "session_id", "order"],
        scans={"next_order": NearestValue("order", ahead=True)},
        sized_by=_get_abandonment_and_purchase_events(carts, transactions),
    )
    is_recovered = col("next_order.timestamp") <= col("timestamp") + recovery_window
    return timeline.filter(col("order").isNull()).select(
        "session_id",
        "product_id",
        "user_id",
        (col("quantity") * col("price")).alias("cart_value"),
        when(is_recovered, col("next_order.transaction_id")).alias("recovered_by"),
        when(is_recovered, col("next_order.timestamp")).alias("recovered_at"),
    )


def _get_abandonment_and_purchase_events(
    carts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Union product-level abandonment and purchase events. Only purchases have ``order`` set."""
    cart_items = explode_carts(carts, "user_id", "timestamp")
    purchases = transactions.dropna(subset=["user_id", "timestamp"]).select(
        "user_id",
        explode("items.product_id").alias("product_id"),
        "timestamp",
        struct("transaction_id", "timestamp").alias("order"),
    )
    return union_by_name([cart_items.filter(col("quantity") > 0), purchases])
