"""Storage-independent access to shop data for reports. All data is read lazily."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.operators import cleaning
from tillroll.operators.session_rows import (
    get_latest_rows,
    nest_rows,
    filter_to_lowest_keys,
)
from tillroll.sources import deliveries, files, store, versions
from tillroll.sources.exports import read_entity_json
from tillroll.sources.outputs import create_empty_df
from tillroll.sources.scratch import create_scratch_dir


class Shop(ABC):
    """Base class that exposes the five entities, each deduplicated by key."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def raw(self, entity: schemas.Entity) -> DataFrame:
        """Return all rows of an entity, including duplicates and older versions."""

    @abstractmethod
    def has_sessions(self) -> bool:
        """Return whether session data exists. All other entities are required."""

    def current(self, entity: schemas.Entity) -> DataFrame:
        """Return the current row for each key, without normalization."""
        return cleaning.deduplicate_by_key(self.raw(entity), entity)

    @property
    def categories(self) -> DataFrame:
        """The categories, whose ids are already unique in the source."""
        return self.raw(schemas.CATEGORIES)

    @property
    def products(self) -> DataFrame:
        """The latest version of each product."""
        return self.current(schemas.PRODUCTS)

    @property
    def users(self) -> DataFrame:
        """The latest version of each user, with date-only values and flattened location columns."""
        return cleaning.normalize_users(self.current(schemas.USERS))

    @property
    def transactions(self) -> DataFrame:
        """Deduplicated transactions, with calendar columns."""
        return cleaning.normalize_transactions(self.current(schemas.TRANSACTIONS))

    @property
    def sessions(self) -> DataFrame:
        """The latest nested record for each session id, with flattened device columns."""
        return cleaning.normalize_sessions(self.current(schemas.SESSIONS))

    @property
    def session_versions(self) -> DataFrame:
        """All delivered versions of each session, used by the page view reports."""
        return cleaning.normalize_sessions(self.raw(schemas.SESSIONS))

    @property
    def session_rows(self) -> DataFrame:
        """One flattened row per user and start time; empty if there is no session data."""
        if self.has_sessions():
            return self._session_rows()
        return get_latest_rows(create_empty_df(self.spark, schemas.SESSIONS.schema))

    @property
    def sessions_for_sql(self) -> DataFrame | None:
        """Sessions with the most complete schema available, or None if there is no session data."""
        return self.sessions if self.has_sessions() else None

    def first_session_rows(self, limit: int) -> DataFrame:
        """Return a superset of the first ``limit`` flat rows by key, selected without a shuffle."""
        if not self.has_sessions():
            return self.session_rows
        return get_latest_rows(filter_to_lowest_keys(self.raw(schemas.SESSIONS), limit))

    def _session_rows(self) -> DataFrame:
        return get_latest_rows(self.raw(schemas.SESSIONS))


class ParquetShop(Shop):
    """Shop backed by raw Parquet tables named ``shop_<entity>.parquet``."""

    def path(self, entity: schemas.Entity) -> str:
        """Return the path of an entity's table."""
        return files.join(self.folder, f"shop_{entity.name}.parquet")

    def raw(self, entity: schemas.Entity) -> DataFrame:
        return self.spark.read.schema(entity.schema).parquet(self.path(entity))

    def has_sessions(self) -> bool:
        return files.exists(self.spark, self.path(schemas.SESSIONS))


class JsonShop(Shop):
    """Shop backed by well-formed JSON files, with sessions at the top level or in ``session/``."""

    def raw(self, entity: schemas.Entity) -> DataFrame:
        folder = self._session_folder() if entity is schemas.SESSIONS else self.folder
        return read_entity_json(self.spark, folder, entity)

    def has_sessions(self) -> bool:
        return bool(
            files.glob_entries(
                self.spark, self._session_folder(), schemas.SESSIONS.file_pattern
            )
        )

    def _session_folder(self) -> str:
        subfolder = files.join(self.folder, "session")
        return subfolder if files.exists(self.spark, subfolder) else self.folder


class StoredShop(Shop):
    """Shop backed by the store the load jobs write. Keys are unique; page views are not stored."""

    def raw(self, entity: schemas.Entity) -> DataFrame:
        if entity is schemas.SESSIONS:
            return nest_rows(self.session_rows)
        return store.entity_table(self.spark, self.folder, entity).read()

    def current(self, entity: schemas.Entity) -> DataFrame:
        # Sessions are keyed by user and start time, so session ids can still have duplicates.
        return (
            super().current(entity) if entity is schemas.SESSIONS else self.raw(entity)
        )

    def first_session_rows(self, limit: int) -> DataFrame:
        return self.session_rows

    def has_sessions(self) -> bool:
        return store.session_table(self.spark, self.folder).exists()

    @property
    def sessions_for_sql(self) -> DataFrame | None:
        return self.session_rows if self.has_sessions() else None

    def _session_rows(self) -> DataFrame:
        return store.session_table(self.spark, self.folder).read()


def open_shop(spark: SparkSession, folder: str) -> Shop:
    """Detect the folder's layout (Parquet, JSON, export or store) and return the matching Shop."""
    if files.glob_entries(spark, folder, "shop_*.parquet"):
        return ParquetShop(spark, folder)
    if files.glob_entries(spark, folder, "*.json"):
        return JsonShop(spark, folder)
    if versions.list_active_versions(spark, folder):
        return JsonShop(spark, versions.current(spark, folder))
    return StoredShop(spark, folder)


class Feeds:
    """Raw feeds not yet transformed into entities, in Parquet tables named ``<feed>.parquet``."""

    SCHEMAS: dict[str, StructType] = {
        "session_bounds": schemas.SESSION_BOUNDS,
        "page_events": schemas.PAGE_EVENTS,
        "cart_events": schemas.CART_EVENTS,
        "order_requests": schemas.ORDER_REQUESTS,
        "export_records": schemas.RAW_RECORDS,
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, feed: str) -> str:
        """Return the path of a feed's table."""
        return files.join(self.folder, f"{feed}.parquet")

    def raw(self, feed: str) -> DataFrame:
        """Return all rows of a feed, including duplicates."""
        return self.spark.read.schema(self.SCHEMAS[feed]).parquet(self.path(feed))

    @property
    def visits(self) -> DataFrame:
        """Session bounds, one row per tracked session."""
        return self.raw("session_bounds")

    @property
    def page_events(self) -> DataFrame:
        """Page view events, including duplicates."""
        return self.raw("page_events")

    @property
    def cart_events(self) -> DataFrame:
        """Cart update events, including duplicates."""
        return self.raw("cart_events")

    @property
    def order_requests(self) -> DataFrame:
        """Deduplicated orders placed outside a session."""
        return self.raw("order_requests").distinct()

    @property
    def delivery_archive(self) -> str:
        """Path of the archive containing a JSON delivery's unparsed records."""
        return self.path("export_records")

    def delivery_folder(self, *entities: schemas.Entity) -> str:
        """Unpack these entities' archived records into a scratch directory and return its path."""
        folder = files.join(create_scratch_dir(self.spark, "delivery"), "files")
        records_df = deliveries.filter_archived_records(
            self.raw("export_records"), *entities
        )
        deliveries.unpack_archive(records_df, folder)
        return folder
