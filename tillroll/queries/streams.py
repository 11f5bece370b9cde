"""Queries that replay historical data through the streaming tables and return their final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.queries.baskets import WITH_PAIRS
from tillroll.queries.common import WITH_CURRENT_ROWS, result
from tillroll.queries.customers import WITH_LIFETIME_VALUES
from tillroll.queries.fulfilment import WITH_FEEDS
from tillroll.schemas import CART_EVENTS, PAGE_EVENTS, SESSIONS, TRANSACTIONS, Entity
from tillroll.shop import Feeds, ParquetShop
from tillroll.sources.scratch import create_scratch_dir
from tillroll.streaming import clicks, orders
from tillroll.streaming.inputs import replay
from tillroll.streaming.live import StreamingTable
from tillroll.streaming.sessions import SessionUpsert


def _replay_into(target: StreamingTable, path: str, schema: StructType) -> DataFrame:
    return target.follow(replay(target.table.spark, path, schema))


def _replay_entity(target: StreamingTable, folder: str, entity: Entity) -> DataFrame:
    return _replay_into(
        target, ParquetShop(target.table.spark, folder).path(entity), entity.schema
    )


def _replay_page_events(target: StreamingTable, folder: str) -> DataFrame:
    return _replay_into(
        target, Feeds(target.table.spark, folder).path("page_events"), PAGE_EVENTS
    )


def stream_session_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed session store, kept current as session files arrive."""
    table = SessionUpsert(spark, create_scratch_dir(spark, "store"))
    return result(
        _replay_entity(table, folder, SESSIONS),
        "row_key session_id duration conversion_status referrer device_type page_views_count "
        "load_seq",
    )


STREAM_SESSION_UPSERT_SQL = f"""{WITH_CURRENT_ROWS}
SELECT row_key, session_id, duration_seconds AS duration, conversion_status, referrer,
       device_profile.type AS device_type, page_views_count, load_seq
FROM session_rows
"""


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Update revenue per day and payment method as orders arrive."""
    table = orders.DailyRevenue(spark, create_scratch_dir(spark, "daily-revenue"))
    return result(_replay_entity(table, folder, TRANSACTIONS))


STREAM_DAILY_REVENUE_SQL = f"""{WITH_CURRENT_ROWS}
SELECT "timestamp"::DATE AS day, payment_method, count(*) AS transactions,
       coalesce(sum(total), 0)::DOUBLE AS revenue, coalesce(sum(discount), 0)::DOUBLE AS discounts
FROM transactions GROUP BY 1, 2
"""


def stream_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Update each customer's lifetime value and tier as orders arrive."""
    table = orders.CustomerValue(spark, create_scratch_dir(spark, "customer-value"))
    return result(
        _replay_entity(table, folder, TRANSACTIONS),
        "user_id order_count total_spent first_purchase last_purchase clv_score customer_segment",
    )


STREAM_CUSTOMER_VALUE_SQL = f"""{WITH_LIFETIME_VALUES}
SELECT user_id, orders AS order_count, spent::DOUBLE AS total_spent, first_purchase, last_purchase,
       clv_score, tier AS customer_segment
FROM valued
"""


def stream_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Update product co-occurrence counts incrementally, without reprocessing history."""
    table = orders.ProductPairs(spark, create_scratch_dir(spark, "product-pairs"))
    return _replay_entity(table, folder, TRANSACTIONS)


STREAM_PRODUCT_PAIRS_SQL = f"""{WITH_PAIRS}
SELECT a AS product_a, b AS product_b, line_pairs AS co_occurrence_count, last_bought
FROM pairs WHERE a < b
"""


def incremental_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by month and category incrementally, one batch of orders at a time."""
    shop = ParquetShop(spark, folder)
    table = orders.CategoryRevenue(
        spark,
        create_scratch_dir(spark, "category-revenue"),
        shop.products,
        shop.categories,
    )
    return result(_replay_entity(table, folder, TRANSACTIONS))


INCREMENTAL_CATEGORY_REVENUE_SQL = f"""{WITH_CURRENT_ROWS}
SELECT strftime("timestamp", '%Y-%m') AS month, category_id, c.name AS category_name,
       count(DISTINCT transaction_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS items_sold,
       coalesce(sum(subtotal), 0)::DOUBLE AS revenue
FROM lines JOIN products USING (product_id) JOIN shop_categories c USING (category_id)
GROUP BY 1, 2, 3
"""


def stream_session_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the page views of each session ID using a 30-minute inactivity gap."""
    table = clicks.ActivitySessionizer(spark, create_scratch_dir(spark, "spells"))
    return result(
        _replay_page_events(table, folder),
        "session_id first_view last_view page_count entry_page exit_page reached_checkout",
    )


STREAM_SESSION_ASSEMBLY_SQL = f"""{WITH_FEEDS}, paused AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (
               PARTITION BY session_id ORDER BY "timestamp", seq) > INTERVAL 30 MINUTE AS pause
    FROM page_views
), spells AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY session_id ORDER BY "timestamp", seq)
               AS spell
    FROM paused
)
SELECT session_id, min("timestamp") AS first_view, max("timestamp") AS last_view,
       count(*) AS page_count, first(page_type ORDER BY "timestamp", seq) AS entry_page,
       last(page_type ORDER BY "timestamp", seq) AS exit_page,
       count(*) FILTER (page_type IN ('checkout', 'confirmation')) > 0 AS reached_checkout
FROM spells GROUP BY session_id, spell
"""


def stream_hourly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Update hourly traffic and funnel stage counts as page views arrive."""
    table = clicks.HourlyFunnel(spark, create_scratch_dir(spark, "hourly-funnel"))
    return _replay_page_events(table, folder)


STREAM_HOURLY_FUNNEL_SQL = f"""{WITH_FEEDS}
SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS page_views,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (page_type = 'product_detail') AS product_sessions,
       count(DISTINCT session_id) FILTER (page_type = 'cart') AS cart_sessions,
       count(DISTINCT session_id) FILTER (page_type = 'checkout') AS checkout_sessions,
       count(DISTINCT session_id) FILTER (page_type = 'confirmation') AS confirmed_sessions
FROM page_views GROUP BY 1
"""


def stream_view_to_cart(spark: SparkSession, folder: str) -> DataFrame:
    """Join product views to the add-to-cart events that follow within ten minutes."""
    table = clicks.ViewToCart(spark, create_scratch_dir(spark, "view-to-cart"))
    page_path, cart_path = map(
        Feeds(spark, folder).path, ("page_events", "cart_events")
    )
    page_stream = replay(spark, page_path, PAGE_EVENTS)
    cart_stream = replay(spark, cart_path, CART_EVENTS)
    return result(table.follow(page_stream, cart_stream))


STREAM_VIEW_TO_CART_SQL = f"""{WITH_FEEDS}
SELECT session_id, v.seq AS view_seq, c.seq AS cart_seq, product_id, quantity,
       date_diff('microsecond', v."timestamp", c."timestamp") / 1e6 AS seconds_to_cart
FROM page_views v JOIN cart_changes c USING (session_id, product_id)
WHERE page_type = 'product_detail' AND quantity > 0
  AND c."timestamp" BETWEEN v."timestamp" AND v."timestamp" + INTERVAL 10 MINUTE
"""
