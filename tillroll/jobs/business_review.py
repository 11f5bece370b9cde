"""Business review of orders and sessions: lifetime value, conversion funnel and dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.concurrency import map_concurrently
from tillroll.jobs.headlines import build_report_summary
from tillroll.operators import customers, dashboard, funnel
from tillroll.shop import Shop
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize

# Dashboard metrics included in the summary, keyed by label.
_SUMMARY_METRICS = {
    "revenue": "total_revenue",
    "discount": "total_discount",
    "transactions": "total_transactions",
    "users": "total_users",
    "products": "total_products",
    "active_products": "active_products",
}


def run(shop: Shop, output_folder: str) -> DataFrame:
    """Publish the business review reports and return a summary.

    Without session data, the funnel is skipped and the dashboard shows no engagement.
    """
    customer_totals, traffic = map_concurrently(
        shop.spark,
        lambda df: materialize(df, "review"),
        [
            customers.customer_totals(shop.transactions),
            funnel.aggregate_traffic(shop.session_rows),
        ],
    )
    reports = {
        "top_customers": customers.customer_lifetime_value(customer_totals),
        "tiers": customers.clv_segment_summary(customer_totals),
        "dashboard": dashboard.business_dashboard(
            customer_totals, shop.users, shop.products, traffic
        ),
    }
    if shop.has_sessions():
        reports["funnel"] = funnel.conversion_funnel(traffic)
        for name, column in funnel.CHANNELS.items():
            reports[f"conversion_by_{name}"] = funnel.conversion_breakdown(
                traffic, {name: column}
            )
    with publish(shop.spark, output_folder) as output:
        written = output.write_all(**reports)
    return _build_summary(written)


def _build_summary(reports: dict[str, DataFrame]) -> DataFrame:
    metrics = reports["dashboard"].select(
        [
            col(metric).cast("double").alias(label)
            for label, metric in _SUMMARY_METRICS.items()
        ]
    )
    sections = {
        "customer": reports["top_customers"].select("user_id", "clv_score"),
        "tier": reports["tiers"].select("segment", "customer_count"),
        "dashboard": metrics.unpivot([], None, "label", "value"),
    }
    if "funnel" in reports:
        stage = funnel.stage_name_column(funnel.STAGE_KEYS)
        sections["funnel"] = reports["funnel"].select(stage, "sessions")
        for name in funnel.CHANNELS:
            sections[name] = reports[f"conversion_by_{name}"].select(
                "value", "conversion_rate"
            )
    return build_report_summary(
        "section string, label string, value double", **sections
    )
