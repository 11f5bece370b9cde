"""Queries that run each reporting job end to end and return its summary metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import (
    batch_analytics,
    business_review,
    chart_datasets,
    dataset_export,
    sales_report,
    session_load,
    session_lookup,
)
from tillroll.operators.customers import FREQUENCY_BANDS
from tillroll.operators.funnel import STAGE_KEYS
from tillroll.queries import baskets, customers, sales, sessions, traffic
from tillroll.schemas import SESSIONS
from tillroll.shop import open_shop
from tillroll.sources.scratch import create_scratch_dir


def batch_analytics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the tables as gzipped JSON files and run the batch analytics job on the export."""
    shop = open_shop(spark, folder)
    exported = dataset_export.export(
        shop, create_scratch_dir(spark, "export"), compression="gzip"
    )
    return batch_analytics.run(
        spark, exported.folder, create_scratch_dir(spark, "batch")
    )


BATCH_ANALYTICS_JOB_SQL = f"""
SELECT 'customer' AS report, user_id AS label, total_orders AS n, total_spent AS amount
FROM ({customers.TOP_CUSTOMERS_SQL})
UNION ALL SELECT 'payment', payment_method, transaction_count, total_revenue
FROM ({sales.REVENUE_BY_PAYMENT_METHOD_SQL})
UNION ALL
SELECT 'month', printf('%04d-%02d', transaction_year, transaction_month), transactions, revenue
FROM ({sales.MONTHLY_REVENUE_SQL})
UNION ALL SELECT 'cohort', cohort_month, total_transactions, total_revenue
FROM ({customers.COHORT_SPENDING_SQL})
UNION ALL SELECT 'category', category_id, order_count, revenue
FROM ({sales.CATEGORY_PERFORMANCE_SQL})
UNION ALL SELECT 'device', device_type, total_sessions, conversion_rate
FROM ({traffic.DEVICE_CONVERSION_SQL})
UNION ALL (
    SELECT 'pair', product_a || '|' || product_b AS pair, co_occurrence_count, NULL
    FROM ({baskets.PRODUCT_PAIRS_SQL}) ORDER BY co_occurrence_count DESC, pair LIMIT 15)
"""


def sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report best sellers, revenue per category and customer segments by purchase frequency."""
    return sales_report.run(
        open_shop(spark, folder), create_scratch_dir(spark, "sales-report")
    )


SALES_REPORT_JOB_SQL = f"""
SELECT 'product' AS report, rank, product_id AS label, total_quantity_sold AS n,
       total_revenue AS revenue
FROM ({sales.TOP_SELLING_PRODUCTS_SQL})
UNION ALL SELECT 'category', rank, category_id, number_of_transactions, total_revenue
FROM ({sales.REVENUE_BY_CATEGORY_SQL}) WHERE category_id IS NOT NULL
UNION ALL
SELECT 'segment', row_number() OVER (ORDER BY list_position({list(FREQUENCY_BANDS)}, segment))::INT,
       segment, customer_count, total_revenue
FROM ({customers.FREQUENCY_SEGMENTS_SQL}) WHERE segment <> 'TOTAL'
"""


def session_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the session store and run all its lookups."""
    store_dir = create_scratch_dir(spark, "store")
    session_load.create_store(open_shop(spark, folder).raw(SESSIONS), store_dir)
    return session_lookup.run(spark, store_dir, create_scratch_dir(spark, "lookups"))


SESSION_LOOKUP_JOB_SQL = f"""
SELECT 'users' AS report, user_id AS label, sessions AS n FROM ({sessions.SAMPLE_USER_IDS_SQL})
UNION ALL SELECT 'history', row_key, duration FROM ({sessions.USER_SESSIONS_SQL})
WHERE visit_no <= 5 AND user_id = (SELECT min(user_id) FROM shop_sessions)
UNION ALL (
    SELECT 'converted', row_key, duration FROM ({sessions.CONVERTED_SESSIONS_SQL})
    ORDER BY row_key LIMIT 5)
UNION ALL (
    SELECT 'detail', row_key, page_views_count FROM ({sessions.HEAD_BY_ROW_KEY_SQL})
    ORDER BY row_key LIMIT 1)
UNION ALL SELECT 'device', device_type, sessions FROM ({traffic.DEVICE_SHARE_SQL})
"""


def business_review_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer lifetime value, the conversion funnel and the dashboard KPIs."""
    return business_review.run(
        open_shop(spark, folder), create_scratch_dir(spark, "review")
    )


BUSINESS_REVIEW_JOB_SQL = f"""
SELECT 'customer' AS section, user_id AS label, clv_score AS "value"
FROM ({customers.CUSTOMER_LIFETIME_VALUE_SQL})
UNION ALL SELECT 'tier', segment, customer_count FROM ({customers.CLV_SEGMENT_SUMMARY_SQL})
UNION ALL SELECT 'funnel', {list(STAGE_KEYS)}[stage_no], sessions
FROM ({traffic.CONVERSION_FUNNEL_SQL})
UNION ALL SELECT dimension, "value", conversion_rate FROM ({traffic.CONVERSION_BREAKDOWN_SQL})
WHERE dimension <> 'status'
UNION ALL
SELECT 'dashboard',
       unnest(['revenue', 'discount', 'transactions', 'users', 'products', 'active_products']),
       unnest([total_revenue, total_discount, total_transactions, total_users, total_products,
               active_products])
FROM ({sales.BUSINESS_DASHBOARD_SQL})
"""


def chart_datasets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data series for the six management charts."""
    return chart_datasets.run(
        open_shop(spark, folder), create_scratch_dir(spark, "charts")
    )


CHART_DATASETS_JOB_SQL = f"""
SELECT 'categories' AS series, category_name AS label, revenue AS "value"
FROM ({sales.TOP_CATEGORIES_BY_NAME_SQL})
UNION ALL SELECT 'products', product_id, total_quantity_sold FROM ({sales.TOP_SELLING_PRODUCTS_SQL})
UNION ALL SELECT 'months', month, revenue FROM ({sales.MONTHLY_REVENUE_TREND_SQL})
UNION ALL SELECT 'segments', segment, customer_count FROM ({customers.PERCENTILE_SEGMENTS_SQL})
UNION ALL SELECT 'funnel', {list(STAGE_KEYS)}[stage[1]::INT], per_100k
FROM ({traffic.FUNNEL_DROP_OFF_SQL}) WHERE per_100k IS NOT NULL
UNION ALL SELECT dimension || 's', "value", conversion_rate FROM ({traffic.CHANNEL_PERFORMANCE_SQL})
"""
