"""Load a store once and run a series of named queries against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.jobs import entity_load, product_merge, session_load
from tillroll.jobs.headlines import build_report_summary
from tillroll.plans.ranking import add_row_numbers
from tillroll.queries import run_named_query
from tillroll.queries.common import sql_iso
from tillroll.queries.loading import WITH_RECORDS, sql_timestamp, sql_int
from tillroll.schemas import SESSIONS, TRANSACTIONS
from tillroll.shop import Feeds, StoredShop, open_shop
from tillroll.sources.outputs import create_empty_df
from tillroll.sources.scratch import create_scratch_dir
from tillroll.sources.store import entity_table

GUEST_ACCOUNT = "user_000001"


def store_question_job(
    spark: SparkSession, folder: str, user_id: str = GUEST_ACCOUNT
) -> DataFrame:
    """Load the delivery, then query best sellers, user history, conversions and one session."""
    store_dir = _create_populated_store(spark, folder)
    max_row_key = (
        StoredShop(spark, store_dir).session_rows.agg(F.max("row_key")).first()[0]
    )
    top_products_df = run_named_query(spark, store_dir, "top_selling_products", limit=3)
    history_df = run_named_query(spark, store_dir, "user_sessions", user_id=user_id)
    converted_df = run_named_query(spark, store_dir, "converted_sessions", limit=5)
    details_df = run_named_query(
        spark, store_dir, "session_details", row_key=max_row_key
    )

    view_counts_df = run_named_query(spark, store_dir, "flatten_sessions").select(
        "row_key", "page_views_count"
    )
    return build_report_summary(
        "question string, rank int, label string, n bigint",
        products=top_products_df.select("rank", "product_id", "total_quantity_sold"),
        history=history_df.select("visit_no", "row_key", "page_views"),
        converted=add_row_numbers(
            converted_df.join(view_counts_df, "row_key"), ["row_key"]
        ).select("rank", "row_key", "page_views_count"),
        session=details_df.filter(col("cell") == "page_views_count").select(
            lit(1), "row_key", "value"
        ),
    )


def _create_populated_store(spark: SparkSession, folder: str) -> str:
    """Create a store with the catalog and delivered transactions and sessions; return its path."""
    store_dir = create_scratch_dir(spark, "store")
    delivery = Feeds(spark, folder).delivery_folder(TRANSACTIONS, SESSIONS)
    product_merge.create_catalog(open_shop(spark, folder).products, store_dir)
    entity_table(spark, store_dir, TRANSACTIONS).replace(
        create_empty_df(spark, TRANSACTIONS.schema)
    )
    session_load.create_store(create_empty_df(spark, SESSIONS.schema), store_dir)
    entity_load.run(spark, delivery, store_dir, [TRANSACTIONS])
    session_load.run(spark, delivery, store_dir)
    return store_dir


STORE_QUESTION_JOB_SQL = f"""{WITH_RECORDS}, delivered AS (
    SELECT doc, doc ->> 'transaction_id' AS id FROM records
    WHERE starts_with(file_name, 'transactions') AND (doc ->> 'transaction_id') IS NOT NULL
), best AS (
    SELECT item ->> 'product_id' AS product_id,
           coalesce(sum({sql_int("quantity", of="item")}), 0) AS n
    FROM (SELECT unnest(json_extract(doc, '$.items[*]')) AS item FROM delivered
          WHERE (SELECT count(*) = count(DISTINCT id) FROM delivered))
    GROUP BY 1 ORDER BY n DESC, product_id LIMIT 3
), visits AS (
    SELECT (doc ->> 'user_id') || '_' || {sql_iso(sql_timestamp("start_time"))} AS row_key, doc,
           coalesce(json_array_length(doc, '$.page_views'), 0) AS n
    FROM records
    WHERE starts_with(file_name, 'sessions_') AND (doc ->> 'session_id') IS NOT NULL
      AND row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY file_name DESC, record_no DESC) = 1
)
SELECT question, rank::INT AS rank, label, n::BIGINT AS n FROM (
    SELECT 'products' AS question, row_number() OVER (ORDER BY n DESC, product_id) AS rank,
           product_id AS label, n
    FROM best JOIN products USING (product_id)
    UNION ALL
    SELECT 'history', row_number() OVER (ORDER BY row_key) AS rank, row_key, n
    FROM visits WHERE (doc ->> 'user_id') = '{GUEST_ACCOUNT}' QUALIFY rank <= 10
    UNION ALL
    SELECT 'converted', row_number() OVER (ORDER BY row_key) AS rank, row_key, n
    FROM visits WHERE (doc ->> 'conversion_status') = 'converted' QUALIFY rank <= 5
    UNION ALL
    SELECT 'session', row_number() OVER (ORDER BY row_key DESC) AS rank, row_key, n
    FROM visits QUALIFY rank = 1
)
"""
