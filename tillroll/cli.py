"""Run a tillroll job and show the first rows of its result."""

import argparse
from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillroll import commands, queries, schemas
from tillroll.jobs import (
    batch_analytics,
    bought_together,
    business_review,
    chart_datasets,
    data_profile,
    dataset_export,
    delivery_check,
    entity_load,
    feed_tables,
    order_fulfilment,
    product_merge,
    sales_report,
    session_load,
    session_lookup,
    table_layout,
    visitor_counts,
)
from tillroll.models import (
    clusters,
    conversion,
    demand,
    next_page,
    recommendations,
    spend,
)
from tillroll.operators.cleaning import table_counts
from tillroll.operators.views import register_views
from tillroll.shop import Feeds, Shop, open_shop
from tillroll.sources.outputs import create_empty_df
from tillroll.sources.store import compact_store
from tillroll.streaming import clicks, orders
from tillroll.streaming.inputs import read_file_stream
from tillroll.streaming.running import StreamConfig
from tillroll.streaming.sessions import SessionUpsert

# Streaming tables with a single file source: name -> (table class, input schema).
_LIVE_TABLES = {
    "sessions": (SessionUpsert, schemas.SESSIONS.schema),
    "daily-revenue": (orders.DailyRevenue, schemas.TRANSACTIONS.schema),
    "customer-value": (orders.CustomerValue, schemas.TRANSACTIONS.schema),
    "product-pairs": (orders.ProductPairs, schemas.TRANSACTIONS.schema),
    "hourly-funnel": (clicks.HourlyFunnel, schemas.PAGE_EVENTS),
    "activity-spells": (clicks.ActivitySessionizer, schemas.PAGE_EVENTS),
}


def _load_entities(spark: SparkSession, delivery: str, store: str) -> DataFrame:
    """Overwrite the four entity tables. Exit with an error unless all of them were loaded."""
    summary_df = entity_load.run(spark, delivery, store)
    if any(row["status"] != entity_load.LOADED for row in summary_df.collect()):
        summary_df.show()
        raise SystemExit("not every entity was loaded")
    return summary_df


def _compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Compact pending changes into the store's tables so that reports avoid merge-on-read."""
    return table_counts(compact_store(spark, store))


def _create_session_store(
    spark: SparkSession, store: str, data: str | None = None
) -> DataFrame:
    """Start the session store, empty or with the sessions in a data folder."""
    if data is None:
        return session_load.create_store(
            create_empty_df(spark, schemas.SESSIONS.schema), store
        )
    return session_load.create_store(
        open_shop(spark, data).raw(schemas.SESSIONS), store
    )


def _fulfil_orders(feeds: Feeds, shop: Shop, output: str) -> DataFrame:
    """Build sessions, priced orders and remaining stock from the raw feeds."""
    return order_fulfilment.run(feeds, shop.products, output)


def _count_product_pairs(shop: Shop, output: str) -> DataFrame:
    """Count how often each pair of products is bought in the same order."""
    return bought_together.run(shop.transactions, output)


def _count_visitors(shop: Shop, summaries: str) -> DataFrame:
    """Write daily session summaries and estimate visitor counts across all stored days."""
    return visitor_counts.run(shop.sessions, summaries)


def _sql(shop: Shop, statement: str) -> DataFrame:
    """Run a SQL statement against views of the cleaned data."""
    register_views(shop.users, shop.products, shop.transactions, shop.sessions_for_sql)
    return shop.spark.sql(statement)


def _train(
    model: Literal["conversion", "demand", "next-page", "recommendations", "spend"],
    shop: Shop,
    output: str,
    cut: date,
) -> DataFrame:
    """Train on data before the cutoff date, then predict and evaluate from that date onward."""
    session_models = {"conversion": conversion, "next-page": next_page}
    order_models = {"recommendations": recommendations, "spend": spend}
    if model == "demand":
        return demand.run(shop.transactions, shop.products, output, cut)
    if model in session_models:
        return session_models[model].run(shop.session_versions, output, cut)
    return order_models[model].run(shop.transactions, output, cut)


def _segment_customers(shop: Shop, output: str, segments: int = 4) -> DataFrame:
    """Cluster customers into segments by recency, frequency and monetary value (RFM)."""
    return clusters.run(shop.transactions, output, segments)


def _stream_table(
    spark: SparkSession,
    table: Literal[tuple(_LIVE_TABLES)],
    arrivals: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Update a streaming table from a Parquet directory, once or on a trigger interval."""
    table_cls, schema = _LIVE_TABLES[table]
    return table_cls(spark, output).follow(
        read_file_stream(spark, arrivals, schema), StreamConfig(every)
    )


def _stream_category_revenue(
    spark: SparkSession,
    arrivals: str,
    shop: Shop,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate revenue by month and category from new order files."""
    table = orders.CategoryRevenue(spark, output, shop.products, shop.categories)
    return table.follow(
        read_file_stream(spark, arrivals, schemas.TRANSACTIONS.schema),
        StreamConfig(every),
    )


def _stream_view_to_cart(
    spark: SparkSession,
    page_events: str,
    cart_events: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Join the product view stream to subsequent add-to-cart events."""
    page_events_df = read_file_stream(spark, page_events, schemas.PAGE_EVENTS)
    cart_events_df = read_file_stream(spark, cart_events, schemas.CART_EVENTS)
    return clicks.ViewToCart(spark, output).follow(
        page_events_df, cart_events_df, StreamConfig(every)
    )


COMMANDS: commands.Commands = {
    "read-transactions": delivery_check.transaction_records,
    "session-manifest": delivery_check.session_manifest,
    "load-entities": _load_entities,
    "create-session-store": _create_session_store,
    "load-sessions": session_load.run,
    "merge-products": product_merge.run,
    "compact-store": _compact_store,
    "profile": data_profile.run,
    "export": dataset_export.run,
    "lay-out": table_layout.run,
    "batch": batch_analytics.run,
    "sales-report": sales_report.run,
    "business-review": business_review.run,
    "chart-datasets": chart_datasets.run,
    "session-lookup": session_lookup.run,
    "bought-together": _count_product_pairs,
    "count-visitors": _count_visitors,
    "assemble-sessions": feed_tables.write_sessions,
    "build-carts": feed_tables.write_carts,
    "price-orders": feed_tables.write_orders,
    "fulfil": _fulfil_orders,
    "sql": _sql,
    "train": _train,
    "segment": _segment_customers,
    "follow": _stream_table,
    "follow-category-revenue": _stream_category_revenue,
    "follow-view-to-cart": _stream_view_to_cart,
}

# Parameters of these types are passed as directory paths on the command line.
_SOURCE_LOADERS = {Shop: open_shop, Feeds: Feeds}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one under ``query`` per named query."""
    parser = commands.create_base_parser("tillroll", __doc__)
    subparsers = commands.add_commands(parser, COMMANDS)
    summary = "Answer one ready-made question about a data folder or a store."
    commands.add_commands(
        subparsers.add_parser("query", help=summary), queries.discover_queries()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    commands.execute(build_parser(), argv, _SOURCE_LOADERS)
