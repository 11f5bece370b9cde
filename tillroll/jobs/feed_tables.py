"""Build the session, cart and priced order tables from the raw feeds, without the catalog."""

from pyspark.sql import DataFrame

from tillroll.operators import orders, visits
from tillroll.shop import Feeds
from tillroll.sources.outputs import publish


def write_sessions(feeds: Feeds, output_folder: str) -> DataFrame:
    """Publish ``sessions``: each visit with its ordered, timed page views and viewed products."""
    with publish(feeds.spark, output_folder) as output:
        return output.write(
            "sessions", visits.assemble_sessions(feeds.visits, feeds.page_events)
        )


def write_carts(feeds: Feeds, output_folder: str) -> DataFrame:
    """Publish ``carts``: each visit's final cart, as a map from product to quantity and price."""
    with publish(feeds.spark, output_folder) as output:
        return output.write(
            "carts", visits.nest_carts(visits.build_carts(feeds.cart_events))
        )


def write_orders(feeds: Feeds, output_folder: str) -> DataFrame:
    """Publish ``orders`` from visits and direct requests, with nested items and no stock check."""
    request_lines = orders.explode_request_lines(feeds.order_requests)
    lines = orders.get_billable_lines(lines_from_carts(feeds), request_lines)
    with publish(feeds.spark, output_folder) as output:
        return output.write("orders", orders.price_orders(lines))


def lines_from_carts(feeds: Feeds) -> DataFrame:
    """Return the order lines for converted visits."""
    visits_with_checkout = visits.with_checkout(feeds.visits, feeds.page_events)
    return orders.cart_to_order_lines(
        visits_with_checkout, visits.build_carts(feeds.cart_events)
    )
