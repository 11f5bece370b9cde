"""Build sessions, priced orders with allocated stock, and stock balances from the raw feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, create_map

from tillroll.concurrency import map_concurrently
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators import orders, stock, visits
from tillroll.plans.totals import cross_join_all
from tillroll.shop import Feeds
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize

# Sort order for allocating stock to each product's order lines.
ALLOCATION_ORDER = ("ordered_at", "order_id", "source", "line_no")


def run(feeds: Feeds, products: DataFrame, output_folder: str) -> DataFrame:
    """Publish ``sessions``, ``orders`` and ``products``, and return the orders.

    Orders include only lines with allocated stock. Inactive products are still allocated to paid
    session orders, but not to direct requests. The inputs are never modified and the three tables
    are published atomically, so a rerun cannot deduct stock twice.
    """
    cart_lines = materialize(visits.build_carts(feeds.cart_events), "cart-lines")
    classified_sessions = visits.classify_sessions(
        feeds.visits, feeds.page_events, cart_lines
    )
    classified_sessions = materialize(classified_sessions, "visits")
    sessions, allocations = map_concurrently(
        feeds.spark,
        lambda task: task(),
        [
            lambda: _build_sessions(feeds, classified_sessions, cart_lines),
            lambda: _build_allocations(
                feeds, classified_sessions, cart_lines, products
            ),
        ],
    )
    balances = stock.stock_balances(products, allocations)

    with publish(feeds.spark, output_folder) as output:
        written = output.write_all(
            sessions=sessions,
            orders=orders.price_orders(
                allocations.filter(col("outcome") == stock.ACCEPTED)
            ),
            products=balances.withColumn("current_stock", col("remaining").cast("int")),
        )
        metrics = cross_join_all(
            written["sessions"].agg(count("*").alias("sessions")),
            written["orders"].agg(count("*").alias("orders")),
            written["products"].agg(sum_or_zero("current_stock").alias("stock_left")),
        )
        output.report(**metrics.first().asDict())
    return written["orders"]


def _build_sessions(
    feeds: Feeds, classified_sessions: DataFrame, cart_lines: DataFrame
) -> DataFrame:
    session_outcomes = classified_sessions.join(
        visits.nest_carts(cart_lines), "session_id", "left"
    ).select(
        "session_id",
        coalesce("cart_contents", create_map()).alias("cart_contents"),
        "conversion_status",
    )
    return visits.assemble_sessions(classified_sessions, feeds.page_events).join(
        session_outcomes, "session_id"
    )


def _build_allocations(
    feeds: Feeds,
    classified_sessions: DataFrame,
    cart_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    lines = orders.get_billable_lines(
        orders.cart_to_order_lines(classified_sessions, cart_lines),
        orders.explode_request_lines(feeds.order_requests),
    )
    is_session_order = col("source") == orders.SOURCE_SESSION
    allocations = stock.allocate_stock(
        lines, products, ALLOCATION_ORDER, even_if_inactive=is_session_order
    )
    return materialize(allocations, "allocations")
