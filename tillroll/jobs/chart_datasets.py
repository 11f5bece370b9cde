"""Build the datasets for the six management charts, for use with any plotting tool."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.concurrency import map_concurrently
from tillroll.jobs.headlines import build_report_summary
from tillroll.operators import customers, funnel, sales
from tillroll.shop import Shop
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize


def run(shop: Shop, output_folder: str) -> DataFrame:
    """Publish one dataset per chart, replacing the previous output, and return the plotted values.

    Without sessions, the funnel and channel datasets are empty.
    """
    transactions = materialize(sales.sales_facts(shop.transactions), "sales")
    products = shop.products
    product_sales, customer_totals, traffic = map_concurrently(
        shop.spark,
        lambda df: materialize(df, "charts"),
        [
            sales.product_sales(transactions),
            customers.customer_totals(transactions),
            funnel.aggregate_traffic(shop.session_rows),
        ],
    )
    with publish(shop.spark, output_folder) as output:
        charts = output.write_all(
            categories=sales.top_categories_by_name(
                product_sales, products, shop.categories
            ),
            segments=customers.percentile_segments(customer_totals),
            funnel=funnel.funnel_drop_off(traffic).dropna(subset=["per_100k"]),
            months=sales.monthly_revenue_trend(transactions),
            products=sales.top_selling_products(product_sales, products),
            channels=funnel.channel_performance(traffic),
        )

    def get_conversion_rates(dimension: str) -> DataFrame:
        channels = charts["channels"].filter(col("dimension") == dimension)
        return channels.select("value", "conversion_rate")

    return build_report_summary(
        "series string, label string, value double",
        categories=charts["categories"].select("category_name", "revenue"),
        segments=charts["segments"].select("segment", "customer_count"),
        funnel=charts["funnel"].select(
            funnel.stage_name_column(funnel.STAGE_KEYS), "per_100k"
        ),
        months=charts["months"].select("month", "revenue"),
        products=charts["products"].select("product_id", "total_quantity_sold"),
        devices=get_conversion_rates("device"),
        referrers=get_conversion_rates("referrer"),
    )
