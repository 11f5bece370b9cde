"""Fully refresh the store's categories, products, users and transactions from a delivery."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.concurrency import map_concurrently
from tillroll.operators.cleaning import duplicate_keys
from tillroll.plans.totals import union_by_name
from tillroll.sources import deliveries, store
from tillroll.sources.outputs import publish, create_single_partition_df

LOADED = "loaded"
REFUSED = "refused"
STOPPED = "stopped"

_SUMMARY_SCHEMA = (
    "entity string, files bigint, records bigint, rejected bigint, repeated_keys bigint, "
    "status string, row_count bigint"
)


@dataclass(frozen=True)
class _ValidationResult:
    entity: schemas.Entity
    accepted: DataFrame
    quarantined: DataFrame
    files: int
    records: int
    rejected: int
    repeated_keys: int


def run(
    spark: SparkSession,
    delivery_folder: str,
    store_folder: str,
    entities: Sequence[schemas.Entity] = schemas.CORE_ENTITIES,
) -> DataFrame:
    """Overwrite the tables of ``entities`` (all four by default) and return a summary row for each.

    All entities are validated first. If any has no input file, all are marked ``stopped`` and the
    store is unchanged. An entity with duplicate keys is ``refused`` and keeps its previous table;
    the others are ``loaded``. Records that are not JSON objects or have no key are quarantined.
    """
    results = map_concurrently(
        spark, lambda entity: _validate_entity(spark, delivery_folder, entity), entities
    )
    if not all(result.files for result in results):
        return create_single_partition_df(
            spark,
            [_build_summary_row(result, STOPPED) for result in results],
            _SUMMARY_SCHEMA,
        )

    with publish(spark, store.load_log_path(store_folder, "entities")) as output:
        summary_rows = map_concurrently(
            spark, lambda result: _refresh_table(spark, result, store_folder), results
        )
        written = output.write_all(
            quarantine=union_by_name(result.quarantined for result in results),
            summary=create_single_partition_df(spark, summary_rows, _SUMMARY_SCHEMA),
        )
    return written["summary"]


def _validate_entity(
    spark: SparkSession, folder: str, entity: schemas.Entity
) -> _ValidationResult:
    accepted, quarantined = deliveries.ingest_delivery(spark, folder, entity)
    rejected_count = quarantined.count()
    return _ValidationResult(
        entity,
        accepted,
        quarantined,
        files=len(deliveries.list_delivery_files(spark, folder, entity)),
        records=accepted.count() + rejected_count,
        rejected=rejected_count,
        repeated_keys=duplicate_keys(accepted, entity.key).count(),
    )


def _refresh_table(
    spark: SparkSession, result: _ValidationResult, store_folder: str
) -> dict:
    if result.repeated_keys:
        return _build_summary_row(result, REFUSED)
    table = store.entity_table(spark, store_folder, result.entity)
    table.replace(result.accepted.select(result.entity.fields.names))
    return _build_summary_row(result, LOADED, table.read().count())


def _build_summary_row(
    result: _ValidationResult, status: str, row_count: int = 0
) -> dict:
    return {
        "entity": result.entity.name,
        "files": result.files,
        "records": result.records,
        "rejected": result.rejected,
        "repeated_keys": result.repeated_keys,
        "status": status,
        "row_count": row_count,
    }
