"""Deduplication, normalization and key checks for raw rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    month,
    try_divide,
    year,
)

from tillroll import schemas
from tillroll.plans.ranking import first_per_key
from tillroll.plans.totals import union_by_name


def latest_version(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the highest ``load_seq`` per key. Null keys form a single group."""
    return first_per_key(rows, keys, [desc("load_seq")])


def get_latest_sessions(sessions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``session_id`` and the given columns from the latest version of each session.

    Columns are projected before deduplication, so that only values derived from the page views
    are shuffled, not the page views themselves.
    """
    projected = sessions.select("session_id", "load_seq", *columns)
    return latest_version(projected, "session_id").drop("load_seq")


def without_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key, assuming rows with the same key are exact duplicates.

    Unlike ``dropDuplicates``, this allows nested column pruning in downstream queries.
    """
    return first_per_key(rows, keys, keys)


def deduplicate_by_key(rows: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Return one row per entity key, keeping the latest version if the entity is versioned."""
    return (latest_version if entity.versioned else without_copies)(rows, entity.key)


def normalize_users(users: DataFrame) -> DataFrame:
    """Cast timestamps to dates and flatten the location fields of ``geo_data``."""
    return users.withColumns(
        {
            "registration_date": col("registration_date").cast("date"),
            "last_active": col("last_active").cast("date"),
            **{field: col("geo_data")[field] for field in ("city", "state", "country")},
        }
    )


def normalize_transactions(transactions: DataFrame) -> DataFrame:
    """Add the calendar columns that reports group by."""
    transaction_date = col("timestamp").cast("date")
    return transactions.withColumns(
        {
            "transaction_date": transaction_date,
            "transaction_month": month(transaction_date),
            "transaction_year": year(transaction_date),
        }
    )


def normalize_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``session_date`` and flatten the ``device_profile`` fields."""
    device = col("device_profile")
    return sessions.withColumns(
        {
            "session_date": col("start_time").cast("date"),
            **{f"device_{field}": device[field] for field in ("type", "os", "browser")},
        }
    )


def impute_mean_price(products: DataFrame) -> DataFrame:
    """Fill a null ``base_price`` with the unrounded mean price and flag it in ``price_filled``."""
    price = col("base_price")
    mean_price = products.agg(
        try_divide(F.sum(price).cast("double"), count(price))
    ).scalar()
    return products.withColumns(
        {
            "base_price": coalesce(price.cast("double"), mean_price),
            "price_filled": price.isNull() & mean_price.isNotNull(),
        }
    )


def duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return ``key_value`` and ``row_count`` per duplicate key. Null keys form a single group."""
    counts = rows.groupBy(col(key).alias("key_value")).agg(
        count("*").alias("row_count")
    )
    return counts.filter(col("row_count") > 1)


def null_key_count(rows: DataFrame, key: str) -> DataFrame:
    """Return a single row with ``null_keys``, the number of rows whose key is null."""
    return rows.filter(col(key).isNull()).agg(count("*").alias("null_keys"))


def table_counts(tables: Mapping[schemas.Entity, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_by_name(
        rows.agg(lit(entity.name).alias("table_name"), count("*").alias("row_count"))
        for entity, rows in tables.items()
    )
