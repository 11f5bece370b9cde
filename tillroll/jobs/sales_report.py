"""Sales report: best sellers, revenue per category and customers by purchase frequency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.concurrency import map_concurrently
from tillroll.jobs.headlines import build_report_summary
from tillroll.operators import customers, sales
from tillroll.plans.ranking import add_row_numbers
from tillroll.shop import Shop
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize


def run(shop: Shop, output_folder: str, best_sellers: int = 10) -> DataFrame:
    """Publish the three reports with their row counts, and return a ranked summary."""
    transactions = materialize(sales.sales_facts(shop.transactions), "sales")
    products = shop.products
    product_sales = materialize(sales.product_sales(transactions), "product-sales")
    with publish(shop.spark, output_folder) as output:
        reports = output.write_all(
            best_sellers=sales.top_selling_products(
                product_sales, products, best_sellers
            ),
            categories=sales.revenue_by_category(
                product_sales, products, shop.categories
            ),
            segments=customers.frequency_segments(
                customers.customer_totals(transactions)
            ),
        )
        row_counts = map_concurrently(
            shop.spark, lambda report: report.count(), reports.values()
        )
        output.report(
            **{f"{name}_rows": count for name, count in zip(reports, row_counts)}
        )

    categories = reports["categories"].dropna(subset=["rank"])
    segments = reports["segments"].filter(col("segment") != "TOTAL")
    return build_report_summary(
        "report string, rank int, label string, n bigint, revenue double",
        product=reports["best_sellers"].select(
            "rank", "product_id", "total_quantity_sold", "total_revenue"
        ),
        category=categories.select(
            "rank", "category_id", "number_of_transactions", "total_revenue"
        ),
        segment=add_row_numbers(segments, [customers.band_sort_key()]).select(
            "rank", "segment", "customer_count", "total_revenue"
        ),
    )
