"""Daily batch job that builds the sales, session, basket and cohort reports from JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, date_format, lit, make_date

from tillroll import schemas
from tillroll.concurrency import map_concurrently
from tillroll.jobs.headlines import build_report_summary
from tillroll.operators import baskets, cleaning, customers, funnel, sales
from tillroll.operators.users import cohort_spending
from tillroll.operators.views import register_views
from tillroll.plans.ranking import order_by_measure_desc
from tillroll.shop import JsonShop
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize

SUMMARY_TOP_PAIRS = 15

# These fields account for most of the data size and are not used by this job's reports.
_UNUSED_SESSION_FIELDS = ("page_views", "viewed_products", "cart_contents", "geo_data")


class _ParquetStagedSource(JsonShop):
    """Source that stages the JSON input as Parquet to avoid reparsing it for each report."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        read_json = super().raw
        entities = schemas.ENTITIES if self.has_sessions() else schemas.CORE_ENTITIES
        self.unparsed = {entity: read_json(entity) for entity in entities}
        self.tables = dict(
            zip(entities, map_concurrently(spark, self._parse, entities))
        )

    def raw(self, entity: schemas.Entity) -> DataFrame:
        return self.tables[entity]

    @property
    def sessions_for_sql(self) -> DataFrame | None:
        if schemas.SESSIONS not in self.unparsed:
            return None
        deduplicated = cleaning.deduplicate_by_key(
            self.unparsed[schemas.SESSIONS], schemas.SESSIONS
        )
        return cleaning.normalize_sessions(deduplicated)

    def _parse(self, entity: schemas.Entity) -> DataFrame:
        unused_fields = _UNUSED_SESSION_FIELDS if entity is schemas.SESSIONS else ()
        return materialize(self.unparsed[entity].drop(*unused_fields), entity.name)


def run(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    product_id: str = baskets.FEATURED_PRODUCT,
) -> DataFrame:
    """Load and clean the input, register SQL views, publish the reports and return a summary.

    The job fails before writing anything if an entity file is missing. Session files are optional:
    without them, only the device report is skipped.
    """
    shop = _ParquetStagedSource(spark, data_folder)
    users, products = shop.users, shop.products
    transactions = materialize(shop.transactions, "clean-transactions")
    views = register_views(users, products, transactions, shop.sessions_for_sql)

    customer_totals = customers.customer_totals(transactions)
    reports = {
        "top_customers": customers.top_customers(customer_totals),
        "revenue_by_payment_method": sales.revenue_by_payment_method(transactions),
        "monthly_revenue": sales.monthly_revenue(transactions),
        "category_performance": sales.category_performance(
            transactions, views["products"]
        ),
        "cohort_spending": cohort_spending(users, customer_totals),
        "product_pairs": views["product_pairs"],
        "recommendations": baskets.recommend_for_product(
            baskets.multi_product_baskets(transactions), product_id
        ),
    }
    if "sessions" in views:
        reports["device_conversion"] = funnel.device_conversion(shop.sessions)

    with publish(spark, output_folder) as output:
        written = output.write_all(**reports)
        input_counts = cleaning.table_counts(shop.tables).collect()
        output.report(
            **{f"{table}_read": row_count for table, row_count in input_counts},
            null_user_ids=cleaning.null_key_count(users, "user_id").first()[0],
        )
    return _build_summary(written)


def _build_summary(reports: dict[str, DataFrame]) -> DataFrame:
    month = date_format(
        make_date("transaction_year", "transaction_month", lit(1)), "yyyy-MM"
    )
    pairs = reports["product_pairs"].select(
        concat_ws("|", "product_a", "product_b").alias("pair"), "co_occurrence_count"
    )
    sections = {
        "customer": reports["top_customers"].select(
            "user_id", "total_orders", "total_spent"
        ),
        "payment": reports["revenue_by_payment_method"].drop("avg_transaction"),
        "month": reports["monthly_revenue"].select(month, "transactions", "revenue"),
        "category": reports["category_performance"].drop("items_sold"),
        "cohort": reports["cohort_spending"].select(
            "cohort_month", "total_transactions", "total_revenue"
        ),
        "pair": pairs.orderBy(
            order_by_measure_desc("co_occurrence_count", "pair")
        ).limit(SUMMARY_TOP_PAIRS),
    }
    if "device_conversion" in reports:
        sections["device"] = reports["device_conversion"].select(
            "device_type", "total_sessions", "conversion_rate"
        )
    return build_report_summary(
        "report string, label string, n bigint, amount double", **sections
    )
