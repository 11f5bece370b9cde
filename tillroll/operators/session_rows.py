"""Build and query flat session rows keyed by user and start time.

The row key clusters each user's sessions in chronological order. On a table sorted by this key,
the filters below are pushed down to the Parquet scan and skip non-matching row groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    dense_rank,
    from_json,
    inline,
    lit,
    min_by,
    regexp_replace,
    struct,
    substring,
    to_json,
    zeroifnull,
)

from tillroll.functions.times import format_iso_timestamp
from tillroll.operators.cleaning import latest_version
from tillroll.plans.ranking import top_per_key
from tillroll.schemas import SESSIONS
from tillroll.vocabulary import is_converted

# The sixteen cells of a row, grouped by column family.
COLUMN_FAMILIES = {
    "session_info": (
        "session_id",
        "duration",
        "conversion_status",
        "referrer",
        "start_time",
        "end_time",
    ),
    "device": ("device_type", "device_os", "device_browser"),
    "geo": ("city", "state", "country", "ip_address"),
    "activity": ("viewed_products", "cart_contents", "page_views_count"),
}
_TIMESTAMP_COLUMNS = ("start_time", "end_time")
_JSON_COLUMNS = ("viewed_products", "cart_contents")


def session_row_key() -> Column:
    """Build a session's row key in the form ``<user_id>_<start_time>``."""
    return concat("user_id", lit("_"), format_iso_timestamp(col("start_time")))


def extract_user_id(row_key: Column) -> Column:
    """Extract the user id from a row key. The id itself may contain underscores."""
    return regexp_replace(row_key, r"_[^_]*\z", "")


def flatten_sessions(sessions: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Flatten each nested session into its row key, user id, cells and ``extra_columns``."""
    json_options = {"ignoreNullFields": "false"}
    # Count page views using one small field so that the other fields are pruned from the scan.
    page_view_count = array_size("page_views.view_duration")
    return sessions.select(
        session_row_key().alias("row_key"),
        "user_id",
        "session_id",
        col("duration_seconds").alias("duration"),
        "conversion_status",
        "referrer",
        "start_time",
        "end_time",
        col("device_profile.type").alias("device_type"),
        col("device_profile.os").alias("device_os"),
        col("device_profile.browser").alias("device_browser"),
        *(col("geo_data")[field].alias(field) for field in COLUMN_FAMILIES["geo"]),
        *(to_json(name, json_options).alias(name) for name in _JSON_COLUMNS),
        zeroifnull(page_view_count).alias("page_views_count"),
        *extra_columns,
    )


def nest_rows(df: DataFrame) -> DataFrame:
    """Rebuild nested sessions from flat rows, omitting page views as only their count is stored."""
    device_fields = [
        col(name).alias(name.removeprefix("device_"))
        for name in COLUMN_FAMILIES["device"]
    ]
    return df.select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        col("duration").alias("duration_seconds"),
        struct(*COLUMN_FAMILIES["geo"]).alias("geo_data"),
        struct(*device_fields).alias("device_profile"),
        *(
            from_json(name, SESSIONS.fields[name].dataType).alias(name)
            for name in _JSON_COLUMNS
        ),
        "conversion_status",
        "referrer",
        "load_seq",
    )


def filter_to_lowest_keys(sessions: DataFrame, limit: int) -> DataFrame:
    """Return all versions of the nested sessions with the ``limit`` lowest row keys.

    Each task keeps only its local lowest keys. A user id never sorts after its row keys, so the
    second scan can push down a user id filter to skip row groups.
    """
    key = session_row_key()
    ranked_keys = sessions.select(
        key.alias("key"), dense_rank().over(Window.orderBy(key)).alias("rank")
    )
    last_key = lit(
        ranked_keys.filter(col("rank") <= limit).agg(F.max("key")).first()[0]
    )
    return sessions.filter((col("user_id") <= last_key) & (key <= last_key))


def get_latest_rows(sessions: DataFrame) -> DataFrame:
    """Flatten sessions and deduplicate by row key, keeping the highest ``load_seq``."""
    flattened = flatten_sessions(sessions, "load_seq")
    # The key's two components are cheaper to shuffle than the key, which most reports never need.
    return latest_version(flattened, "user_id", "start_time").withColumn(
        "row_key", session_row_key()
    )


def head_by_row_key(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in row key order."""
    return df.orderBy("row_key").limit(limit)


def get_first_users(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` lowest user ids with their ``sessions`` counts."""
    session_counts = df.groupBy("user_id").agg(count("*").alias("sessions"))
    return session_counts.orderBy("user_id").limit(limit)


def get_user_rows(df: DataFrame, user_id: str) -> DataFrame:
    """Look up a user's rows by key prefix. The id check excludes longer ids with that prefix."""
    return df.filter(
        col("row_key").startswith(f"{user_id}_") & (col("user_id") == user_id)
    )


def user_sessions(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest ``limit`` sessions for each user in ``df``, numbered from 1."""
    return top_per_key(df, ["user_id"], ["start_time"], limit, rank="visit_no").select(
        "user_id",
        "visit_no",
        "row_key",
        "session_id",
        "start_time",
        "duration",
        "conversion_status",
        "device_type",
        col("device_browser").alias("browser"),
        "city",
        "state",
        col("page_views_count").alias("page_views"),
    )


def converted_sessions(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` converted sessions in row key order."""
    converted = df.filter(is_converted()).select(
        "row_key",
        "user_id",
        "session_id",
        "start_time",
        "duration",
        "device_type",
        "referrer",
    )
    return head_by_row_key(converted, limit)


def session_details(df: DataFrame, row_key: str | None) -> DataFrame:
    """Return the sixteen cells for ``row_key``, or an empty DataFrame if the key is not found."""
    key = lit(row_key).cast("string")
    # When the rows are derived from nested sessions, only the user id filter can be pushed down.
    return cells(
        df.filter((col("user_id") == extract_user_id(key)) & (col("row_key") == key))
    )


def cells(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot to one row per cell, with text in ``value`` or an array or map in ``json_value``."""
    null_string = lit(None).cast("string")

    def build_cell(family: str, name: str) -> Column:
        text = (
            format_iso_timestamp(col(name))
            if name in _TIMESTAMP_COLUMNS
            else col(name).cast("string")
        )
        value, json_value = (
            (null_string, text) if name in _JSON_COLUMNS else (text, null_string)
        )
        return struct(
            lit(family).alias("family"),
            lit(name.removeprefix("device_")).alias("cell"),
            value.alias("value"),
            json_value.alias("json_value"),
        )

    all_cells = [
        build_cell(family, name)
        for family, names in COLUMN_FAMILIES.items()
        for name in names
    ]
    return df.select("row_key", *extra_columns, inline(array(all_cells)))


def verify_load(
    df: DataFrame, limit: int = 100, max_cells: int = 8, max_chars: int = 50
) -> DataFrame:
    """Read back up to ``limit`` rows and return their count with a preview of the first row."""
    # Find the keys first to avoid reading the cells of all other rows.
    last_key = (
        head_by_row_key(df.select("row_key"), limit).agg(F.max("row_key")).first()[0]
    )
    summary = df.filter(col("row_key") <= last_key).agg(
        count("*").alias("rows_read"), min_by(struct("*"), "row_key").alias("first")
    )
    first_row = summary.filter(col("rows_read") > 0).select("rows_read", "first.*")
    preview = substring(coalesce("value", "json_value"), 1, max_chars).alias("preview")
    previews = cells(first_row, "rows_read").select(
        "rows_read", "row_key", "family", "cell", preview
    )
    return previews.orderBy("family", "cell").limit(max_cells)
