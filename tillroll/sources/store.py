"""The shop's data store: a directory with one table per entity and the keyed session table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillroll.plans.ranking import first_per_key
from tillroll.schemas import CORE_ENTITIES, SESSIONS, Entity
from tillroll.sources import files
from tillroll.sources.tables import VERSION_COLUMN, MergedTable


def entity_table(spark: SparkSession, store_folder: str, entity: Entity) -> MergedTable:
    """Return an entity's table of nested rows. Merges upsert on its unique key."""
    return MergedTable(spark, files.join(store_folder, entity.name), [entity.key])


def session_table(spark: SparkSession, store_folder: str) -> MergedTable:
    """Return the table of flattened sessions, sorted by key.

    Merges keep the row with the highest ``load_seq`` per key, breaking ties by the latest merge.
    """
    keys = ["row_key"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, keys, [desc("load_seq"), desc(VERSION_COLUMN)], in_key_order=True
        )

    return MergedTable(
        spark, files.join(store_folder, SESSIONS.name), keys, deduplicate, sort_by=keys
    )


def compact_store(spark: SparkSession, store_folder: str) -> dict[Entity, DataFrame]:
    """Compact every existing table in the store and return their DataFrames by entity."""
    tables = {
        entity: entity_table(spark, store_folder, entity) for entity in CORE_ENTITIES
    }
    tables[SESSIONS] = session_table(spark, store_folder)
    for table in tables.values():
        table.compact()
    return {entity: table.read() for entity, table in tables.items() if table.exists()}


def load_log_path(store_folder: str, load_type: str) -> str:
    """Return the path where a load type publishes its quarantined records and summary."""
    return files.join(store_folder, "loads", load_type)
