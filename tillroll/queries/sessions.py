"""Lookup queries on the flattened, keyed session rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import session_rows
from tillroll.queries.common import WITH_CURRENT_ROWS, result, sql_iso
from tillroll.schemas import SESSIONS
from tillroll.shop import open_shop


def flatten_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten sessions into rows of sixteen attributes, keyed by user and start time."""
    return open_shop(spark, folder).session_rows.drop("load_seq")


_CART_AS_JSON = """'{' || array_to_string([
    to_json(line.key) || ':' || if(line.value IS NULL, 'null',
        '{"quantity":' || coalesce(line.value.quantity::VARCHAR, 'null')
        || ',"price":' || coalesce(line.value.price::VARCHAR, 'null') || '}')
    FOR line IN map_entries(cart_contents)], ',') || '}'"""

FLATTEN_SESSIONS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT row_key, user_id, session_id, duration_seconds AS duration, conversion_status, referrer,
       start_time, end_time, device_profile.type AS device_type, device_profile.os AS device_os,
       device_profile.browser AS device_browser, geo_data.*,
       to_json(viewed_products)::VARCHAR AS viewed_products, {_CART_AS_JSON} AS cart_contents,
       page_views_count
FROM session_rows
"""


def head_by_row_key(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Return the first `limit` sessions in row key order."""
    sessions_df = session_rows.head_by_row_key(
        open_shop(spark, folder).first_session_rows(limit), limit
    )
    return result(
        sessions_df, "row_key session_id conversion_status device_type page_views_count"
    )


HEAD_BY_ROW_KEY_SQL = f"""{WITH_CURRENT_ROWS}
SELECT row_key, session_id, conversion_status, device_profile.type AS device_type, page_views_count
FROM session_rows ORDER BY row_key LIMIT 100
"""


def sample_user_ids(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Return the lowest user IDs and their session counts, as sample inputs for the lookups."""
    return session_rows.get_first_users(open_shop(spark, folder).session_rows, limit)


SAMPLE_USER_IDS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT user_id, count(*) AS sessions FROM session_rows GROUP BY user_id ORDER BY user_id LIMIT 5
"""


def user_sessions(
    spark: SparkSession, folder: str, user_id: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the earliest `limit` sessions per user, optionally filtered to one user."""
    sessions_df = open_shop(spark, folder).session_rows
    filtered_df = (
        sessions_df
        if user_id is None
        else session_rows.get_user_rows(sessions_df, user_id)
    )
    return session_rows.user_sessions(filtered_df, limit)


USER_SESSIONS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY start_time)::INT AS visit_no,
       row_key, session_id, start_time, duration_seconds AS duration, conversion_status,
       device_profile.type AS device_type, device_profile.browser, geo_data.city, geo_data.state,
       page_views_count AS page_views
FROM session_rows QUALIFY visit_no <= 10
"""


def converted_sessions(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the first `limit` converted sessions in row key order."""
    return session_rows.converted_sessions(open_shop(spark, folder).session_rows, limit)


CONVERTED_SESSIONS_SQL = f"""{WITH_CURRENT_ROWS}
SELECT row_key, user_id, session_id, start_time, duration_seconds AS duration,
       device_profile.type AS device_type, referrer
FROM session_rows WHERE conversion_status = 'converted' ORDER BY row_key LIMIT 10
"""


def session_details(
    spark: SparkSession, folder: str, row_key: str | None = None
) -> DataFrame:
    """Unpivot one session into a row per cell, defaulting to the lowest row key."""
    shop = open_shop(spark, folder)
    if row_key is None:
        row_key = (
            shop.raw(SESSIONS).agg(F.min(session_rows.session_row_key())).first()[0]
        )
    return session_rows.session_details(shop.session_rows, row_key)


SESSION_DETAILS_SQL = f"""
SELECT row_key, cells.*
FROM (FROM ({FLATTEN_SESSIONS_SQL}) ORDER BY row_key LIMIT 1), LATERAL (VALUES
    ('session_info', 'session_id', session_id, NULL),
    ('session_info', 'duration', duration::VARCHAR, NULL),
    ('session_info', 'conversion_status', conversion_status, NULL),
    ('session_info', 'referrer', referrer, NULL),
    ('session_info', 'start_time', {sql_iso("start_time")}, NULL),
    ('session_info', 'end_time', {sql_iso("end_time")}, NULL),
    ('device', 'type', device_type, NULL),
    ('device', 'os', device_os, NULL),
    ('device', 'browser', device_browser, NULL),
    ('geo', 'city', city, NULL),
    ('geo', 'state', state, NULL),
    ('geo', 'country', country, NULL),
    ('geo', 'ip_address', ip_address, NULL),
    ('activity', 'viewed_products', NULL, viewed_products),
    ('activity', 'cart_contents', NULL, cart_contents),
    ('activity', 'page_views_count', page_views_count::VARCHAR, NULL)
) cells("family", cell, "value", "json_value")
"""


def verify_load(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Read back up to `limit` session rows and return the count with a preview of the first."""
    return session_rows.verify_load(
        open_shop(spark, folder).first_session_rows(limit), limit
    )


VERIFY_LOAD_SQL = f"""
SELECT (SELECT least(count(DISTINCT (user_id, start_time)), 100) FROM shop_sessions) AS rows_read,
       row_key, "family", cell, left(coalesce("value", "json_value"), 50) AS preview
FROM ({SESSION_DETAILS_SQL}) ORDER BY "family", cell LIMIT 8
"""
