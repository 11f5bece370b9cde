"""Queries for ingesting delivered files, loading the store, and exporting and clustering tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, zeroifnull

from tillroll import schemas
from tillroll.jobs import (
    dataset_export,
    delivery_check,
    entity_load,
    product_merge,
    session_load,
    table_layout,
)
from tillroll.queries.common import WITH_CURRENT_ROWS, result, sql_iso
from tillroll.shop import Feeds, open_shop
from tillroll.sources.scratch import create_scratch_dir

WITH_RECORDS = f"""{WITH_CURRENT_ROWS}, records AS (
    SELECT file_name, record_no,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END
               AS doc
    FROM export_records WHERE ends_with(file_name, '.json')
)"""


def _sql_field(field: str, pattern: str, sql_type: str, of: str = "doc") -> str:
    text_expr = f"({of} ->> '{field}')"
    return f"if(regexp_full_match({text_expr}, '{pattern}'), TRY_CAST({text_expr} AS {sql_type}), NULL)"


def _sql_money(field: str) -> str:
    return (
        _sql_field(field, r"-?\d+(\.\d+)?([eE][+-]?\d+)?", "DECIMAL(18,2)") + "::DOUBLE"
    )


def sql_int(field: str, of: str = "doc") -> str:
    return _sql_field(field, r"-?\d+", "INT", of)


def sql_timestamp(field: str) -> str:
    return _sql_field(
        field, r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?", "TIMESTAMP"
    )


def read_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each delivered transaction record into a typed row with its parse status."""
    records_df = delivery_check.transaction_records(
        spark, Feeds(spark, folder).delivery_archive
    )
    return result(
        records_df.withColumn("line_count", array_size("items")),
        "file_name record_no outcome transaction_id user_id payment_method timestamp line_count "
        "subtotal discount total",
    )


READ_TRANSACTION_FILES_SQL = f"""{WITH_RECORDS}
SELECT file_name, record_no,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN (doc ->> 'transaction_id') IS NULL THEN 'no_key' ELSE 'ok' END AS outcome,
       doc ->> 'transaction_id' AS transaction_id, doc ->> 'user_id' AS user_id,
       doc ->> 'payment_method' AS payment_method, {sql_timestamp("timestamp")} AS "timestamp",
       if(json_type(doc, '$.items') = 'ARRAY', json_array_length(doc, '$.items'), NULL)::INT
           AS line_count,
       {_sql_money("subtotal")} AS subtotal, {_sql_money("discount")} AS discount,
       {_sql_money("total")} AS total
FROM records WHERE starts_with(file_name, 'transactions')
"""


def read_session_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest of the delivered session files, in load order."""
    return delivery_check.session_manifest(spark, Feeds(spark, folder).delivery_archive)


READ_SESSION_CHUNKS_SQL = f"""{WITH_RECORDS}, chunks AS (
    SELECT *, {sql_timestamp("start_time")} AS start_time,
           if(json_type(doc, '$.cart_contents') = 'ARRAY',
              json_extract(doc, '$.cart_contents[*][1]'),
              json_extract(doc, '$.cart_contents.*')) AS cart
    FROM records WHERE starts_with(file_name, 'sessions_')
)
SELECT file_name, row_number() OVER (ORDER BY file_name)::INT AS load_order, count(*) AS records,
       count(*) - count(doc) AS malformed,
       coalesce(sum(json_array_length(doc, '$.page_views')), 0)::BIGINT AS page_views,
       coalesce(sum(len(cart)), 0)::BIGINT AS cart_lines,
       coalesce(sum(list_sum([{sql_int("quantity", of="line")} FOR line IN cart])), 0)::BIGINT
           AS cart_units,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM chunks GROUP BY file_name
"""


def entity_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the four entity tables from the delivery, and summarise the load."""
    delivery = Feeds(spark, folder).delivery_folder(*schemas.CORE_ENTITIES)
    return entity_load.run(spark, delivery, create_scratch_dir(spark, "store"))


ENTITY_STORE_LOAD_SQL = f"""{WITH_RECORDS}, keyed AS (
    SELECT entity, file_name, doc ->> key_field AS id,
           count(*) OVER (PARTITION BY entity, doc ->> key_field) AS holders
    FROM (VALUES ('categories', 'category_id'), ('products', 'product_id'), ('users', 'user_id'),
                 ('transactions', 'transaction_id')) entities(entity, key_field)
    LEFT JOIN records ON starts_with(file_name, entity)
), counted AS (
    SELECT entity, count(DISTINCT file_name) AS files, count(file_name) AS records,
           count(file_name) - count(id) AS rejected,
           count(DISTINCT id) FILTER (holders > 1) AS repeated_keys
    FROM keyed GROUP BY entity
)
SELECT *, if(status = 'loaded', records - rejected, 0) AS row_count
FROM (SELECT *, CASE WHEN min(files) OVER () = 0 THEN 'stopped'
                     WHEN repeated_keys > 0 THEN 'refused' ELSE 'loaded' END AS status
      FROM counted)
"""


def session_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """The session store after the delivered session files have been upserted into it."""
    store_dir = create_scratch_dir(spark, "store")
    session_load.create_store(open_shop(spark, folder).raw(schemas.SESSIONS), store_dir)
    return result(
        session_load.run(
            spark, Feeds(spark, folder).delivery_folder(schemas.SESSIONS), store_dir
        ),
        "row_key session_id duration conversion_status referrer device_type page_views_count "
        "source_file",
    )


SESSION_STORE_LOAD_SQL = f"""{WITH_RECORDS}, puts AS (
    SELECT row_key, session_id, duration_seconds AS duration, conversion_status, referrer,
           device_profile.type AS device_type, page_views_count, NULL AS source_file, 0 AS record_no
    FROM session_rows
    UNION ALL
    SELECT (doc ->> 'user_id') || '_' || {sql_iso(sql_timestamp("start_time"))}, doc ->> 'session_id',
           {sql_int("duration_seconds")}, doc ->> 'conversion_status', doc ->> 'referrer',
           doc ->> '$.device_profile.type',
           coalesce(json_array_length(doc, '$.page_views'), 0)::INT, file_name, record_no
    FROM records WHERE starts_with(file_name, 'sessions_')
)
SELECT * EXCLUDE (record_no) FROM puts WHERE row_key IS NOT NULL AND session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY source_file DESC, record_no DESC) = 1
"""


def merge_product_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered products into the catalog and return the merged catalog."""
    store_dir = create_scratch_dir(spark, "store")
    product_merge.create_catalog(open_shop(spark, folder).products, store_dir)
    catalog_df = product_merge.run(
        spark, Feeds(spark, folder).delivery_archive, store_dir
    )
    return result(
        catalog_df.withColumn(
            "price_points", zeroifnull(array_size("price_history.date"))
        ),
        "product_id action name category_id base_price current_stock is_active price_points",
    )


MERGE_PRODUCT_DELIVERY_SQL = f"""{WITH_RECORDS}, delivered AS (
    SELECT doc ->> 'product_id' AS product_id, doc FROM records
    WHERE starts_with(file_name, 'products') AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, record_no DESC) = 1
)
SELECT product_id, 'kept' AS action, name, category_id, base_price::DOUBLE AS base_price,
       current_stock, is_active, coalesce(len(price_history), 0)::INT AS price_points
FROM products ANTI JOIN delivered USING (product_id)
UNION ALL
SELECT product_id, if(load_seq IS NULL, 'inserted', 'updated'), doc ->> 'name',
       doc ->> 'category_id', {_sql_money("base_price")}, {sql_int("current_stock")},
       {_sql_field("is_active", "true|false", "BOOLEAN")},
       coalesce(json_array_length(doc, '$.price_history'), 0)::INT
FROM delivered LEFT JOIN products USING (product_id)
"""


def dataset_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five entities as JSON, and return control totals read back from the files."""
    return dataset_export.run(
        open_shop(spark, folder), create_scratch_dir(spark, "export")
    )


DATASET_EXPORT_JOB_SQL = """
SELECT entity, records, distinct_keys, coalesce(listed, 0)::BIGINT AS entries,
       coalesce(amount, 0)::DOUBLE AS control_sum, latest
FROM (
    SELECT 'categories', count(*), count(DISTINCT category_id), sum(len(subcategories)), 0, NULL
    FROM shop_categories
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT product_id), sum(len(price_history)),
           sum(current_stock)::DOUBLE, max(creation_date)
    FROM shop_products
    UNION ALL
    SELECT 'users', count(*), count(DISTINCT user_id), 0, 0, max(registration_date) FROM shop_users
    UNION ALL
    SELECT 'transactions', count(*), count(DISTINCT transaction_id), sum(len(items)),
           sum(total)::DOUBLE, max("timestamp")
    FROM shop_transactions
    UNION ALL
    SELECT 'sessions', count(*), count(DISTINCT session_id), sum(len(page_views)),
           sum(list_sum([line.quantity FOR line IN map_values(cart_contents)]))::DOUBLE,
           max(start_time)
    FROM shop_sessions
) totals(entity, records, distinct_keys, listed, amount, latest)
"""


def write_clustered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write partitioned product, user and transaction tables, and summarise each partition."""
    return table_layout.run(
        open_shop(spark, folder), create_scratch_dir(spark, "clustered")
    )


WRITE_CLUSTERED_TABLES_SQL = f"""{WITH_CURRENT_ROWS}
SELECT table_name, nullif(label, '') AS slice, count(*) AS row_count, min(id) AS min_id,
       max(id) AS max_id
FROM (
    SELECT 'products', category_id, product_id FROM products
    UNION ALL SELECT 'users', geo_data.state, user_id FROM users
    UNION ALL
    SELECT 'transactions', strftime("timestamp", '%Y-%m'), transaction_id FROM transactions
) sliced(table_name, label, id)
GROUP BY 1, 2
"""
