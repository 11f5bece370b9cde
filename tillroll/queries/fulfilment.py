"""Queries that derive sessions, carts, orders and stock allocations from raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import feed_tables, order_fulfilment
from tillroll.operators import orders, stock, visits
from tillroll.queries.common import WITH_CURRENT_ROWS, result, sql_half_even
from tillroll.shop import Feeds, open_shop
from tillroll.sources.scratch import create_scratch_dir

WITH_FEEDS = f"""{WITH_CURRENT_ROWS}, page_views AS (
    SELECT DISTINCT * FROM page_events
), cart_changes AS (
    SELECT DISTINCT * FROM cart_events
), carts AS (
    SELECT session_id, product_id, sum(quantity)::BIGINT AS units,
           first(price ORDER BY seq) FILTER (price IS NOT NULL) AS first_price
    FROM cart_changes WHERE product_id IS NOT NULL GROUP BY 1, 2 HAVING sum(quantity) > 0
), visits AS (
    SELECT *, coalesce(end_time, start_time) AS ordered_at,
           session_id IN (SELECT session_id FROM carts) AS has_cart,
           session_id IN (SELECT session_id FROM page_events
                          WHERE page_type IN ('checkout', 'confirmation')) AS reached_checkout
    FROM session_bounds
), requested AS (
    SELECT * EXCLUDE (line, order_lines), line.*
    FROM (SELECT *, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_no
          FROM (SELECT DISTINCT * FROM order_requests))
), billable AS (
    FROM (SELECT 'session' AS source, session_id AS order_id, user_id, payment_method, ordered_at,
                 discount_rate, 0 AS line_no, product_id, units AS quantity,
                 first_price AS unit_price
          FROM visits JOIN carts USING (session_id) WHERE paid AND reached_checkout
          UNION ALL
          SELECT 'request', request_id, user_id, payment_method, "timestamp", discount_rate,
                 line_no, product_id, quantity, unit_price
          FROM requested)
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
)"""


def _sql_stock_before(order_by: str) -> str:
    return f"""list_reduce(
        [coalesce(current_stock, 0)::BIGINT] || coalesce(list(quantity) OVER (
            PARTITION BY product_id ORDER BY {order_by}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []),
        lambda stock, wanted: if(wanted <= stock, stock - wanted, stock))"""


def _sql_price_orders(lines_table: str, header_cols: str) -> str:
    return f"""
SELECT {header_cols}, line_count, amount::DOUBLE AS subtotal, rebate::DOUBLE AS discount,
       (amount - rebate)::DOUBLE AS total
FROM (SELECT *, {sql_half_even("amount * rate * 100", "100", 2)}::DECIMAL(18,2) AS rebate
      FROM (SELECT {header_cols}, coalesce(discount_rate, 0) AS rate, count(*)::INT AS line_count,
                   sum(quantity * unit_price) AS amount
            FROM {lines_table} GROUP BY ALL))
"""


def page_view_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the duration of each tracked page view in seconds."""
    feeds = Feeds(spark, folder)
    page_events_df = feeds.page_events.drop("product_id", "category_id")
    page_views_df = visits.page_view_durations(page_events_df, feeds.visits)
    return result(
        page_views_df.withColumn("view_no", page_views_df["view_no"].cast("int")),
        "session_id seq view_no timestamp page_type view_duration",
    )


PAGE_VIEW_DURATIONS_SQL = f"""{WITH_FEEDS}
SELECT session_id, seq, view_no, "timestamp", page_type, if(length < 0, 0, length) AS view_duration
FROM (SELECT *, row_number() OVER visit::INT AS view_no,
             date_diff('second', "timestamp", coalesce(lead("timestamp") OVER visit, end_time))
                 AS length
      FROM page_views LEFT JOIN session_bounds USING (session_id)
      WINDOW visit AS (PARTITION BY session_id ORDER BY "timestamp", seq))
"""


def assemble_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Nest page views into session records, write them, and return a summary per session."""
    sessions_df = feed_tables.write_sessions(
        Feeds(spark, folder), create_scratch_dir(spark, "sessions")
    )
    return visits.summarize_sessions(sessions_df)


ASSEMBLE_SESSIONS_SQL = f"""{WITH_FEEDS}
SELECT session_id, user_id, start_time, end_time,
       date_diff('second', start_time, end_time) AS duration_seconds, count(seq)::INT AS page_count,
       coalesce(string_agg(coalesce(page_type, '?'), '>' ORDER BY "timestamp", seq)
                    FILTER (seq IS NOT NULL), '') AS path,
       coalesce(string_agg(DISTINCT product_id, ',' ORDER BY product_id)
                    FILTER (page_type = 'product_detail'), '') AS viewed_products
FROM session_bounds LEFT JOIN page_views USING (session_id) GROUP BY 1, 2, 3, 4
"""


def build_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cart events into one cart per session, write the carts, and return their lines."""
    carts_df = feed_tables.write_carts(
        Feeds(spark, folder), create_scratch_dir(spark, "carts")
    )
    return result(visits.explode_carts(carts_df))


BUILD_CARTS_SQL = f"""{WITH_FEEDS}
SELECT session_id, product_id, units AS quantity, first_price::DOUBLE AS price FROM carts
"""


def classify_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each tracked session as converted, abandoned or browsed."""
    feeds = Feeds(spark, folder)
    cart_lines_df = visits.build_carts(feeds.cart_events)
    classified_df = visits.classify_sessions(
        feeds.visits, feeds.page_events, cart_lines_df
    )
    return result(
        classified_df, "session_id has_cart reached_checkout conversion_status"
    )


CLASSIFY_SESSIONS_SQL = f"""{WITH_FEEDS}
SELECT session_id, has_cart, reached_checkout,
       CASE WHEN has_cart AND reached_checkout AND paid THEN 'converted'
            WHEN has_cart THEN 'abandoned' ELSE 'browsed' END AS conversion_status
FROM visits
"""


def cart_to_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build order lines from the carts of converted sessions."""
    return result(
        feed_tables.lines_from_carts(Feeds(spark, folder)),
        "session_id product_id user_id ordered_at quantity unit_price subtotal",
    )


CART_TO_ORDER_LINES_SQL = f"""{WITH_FEEDS}
SELECT session_id, product_id, user_id, ordered_at, units AS quantity,
       first_price::DOUBLE AS unit_price, (units * first_price)::DOUBLE AS subtotal
FROM visits JOIN carts USING (session_id) WHERE paid AND reached_checkout
"""


def price_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Price and write orders from sessions and order requests, before any stock check."""
    return result(
        feed_tables.write_orders(
            Feeds(spark, folder), create_scratch_dir(spark, "orders")
        ),
        "source order_id user_id payment_method ordered_at line_count subtotal discount total",
    )


PRICE_ORDERS_SQL = WITH_FEEDS + _sql_price_orders(
    "billable", "source, order_id, user_id, payment_method, ordered_at"
)


def _compute_allocations(spark: SparkSession, folder: str) -> DataFrame:
    order_by = ["ordered_at", "request_id", "line_no"]
    lines_df = orders.explode_request_lines(Feeds(spark, folder).order_requests)
    products_df = open_shop(spark, folder).products
    return stock.allocate_stock(
        lines_df.select(*order_by, "product_id", "quantity"), products_df, order_by
    )


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate stock to order request lines in FIFO order, never partially filling a line."""
    return result(
        _compute_allocations(spark, folder),
        "request_id line_no product_id quantity outcome stock_after",
    )


_WITH_ALLOCATIONS = f"""{WITH_FEEDS}, served AS (
    SELECT request_id, line_no, product_id, quantity,
           {_sql_stock_before('"timestamp", request_id, line_no')} AS stock_before
    FROM requested JOIN products USING (product_id) WHERE is_active AND quantity > 0
)"""

ALLOCATE_STOCK_SQL = f"""{_WITH_ALLOCATIONS}
SELECT request_id, line_no::INT AS line_no, r.product_id, r.quantity,
       CASE WHEN r.quantity IS NULL OR r.quantity < 1 THEN 'invalid'
            WHEN p.product_id IS NULL THEN 'unknown' WHEN is_active IS NOT TRUE THEN 'inactive'
            WHEN r.quantity <= stock_before THEN 'accepted' ELSE 'short' END AS outcome,
       (stock_before - if(r.quantity <= stock_before, r.quantity, 0))::INT AS stock_after
FROM requested r LEFT JOIN served USING (request_id, line_no)
LEFT JOIN products p ON p.product_id = r.product_id
"""


def remaining_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return remaining stock and unmet demand per product after allocation, with a grand total."""
    return stock.remaining_stock(
        open_shop(spark, folder).products, _compute_allocations(spark, folder)
    )


REMAINING_STOCK_SQL = f"""{_WITH_ALLOCATIONS}, balances AS (
    SELECT product_id, coalesce(current_stock, 0) AS opening,
           coalesce(sum(quantity) FILTER (quantity <= stock_before), 0) AS taken,
           coalesce(sum(quantity) FILTER (quantity > stock_before), 0) AS missed
    FROM products LEFT JOIN served USING (product_id) GROUP BY 1, 2
)
SELECT product_id, coalesce(sum(opening), 0)::BIGINT AS opening_stock,
       coalesce(sum(taken), 0)::BIGINT AS allocated, coalesce(sum(missed), 0)::BIGINT AS unmet,
       coalesce(sum(opening - taken), 0)::BIGINT AS remaining
FROM balances GROUP BY ROLLUP (product_id)
"""


def order_fulfilment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return priced orders from sessions and order requests that can be fulfilled from stock."""
    fulfilled_df = order_fulfilment.run(
        Feeds(spark, folder),
        open_shop(spark, folder).products,
        create_scratch_dir(spark, "fulfilment"),
    )
    return result(
        fulfilled_df,
        "source order_id user_id ordered_at line_count subtotal discount total",
    )


ORDER_FULFILMENT_JOB_SQL = f"""{WITH_FEEDS}, covered AS (
    FROM billable JOIN products USING (product_id) WHERE source = 'session' OR is_active
    QUALIFY quantity <= {_sql_stock_before("ordered_at, order_id, source, line_no")}
){_sql_price_orders("covered", "source, order_id, user_id, ordered_at")}"""
