"""Export the five entities as nested JSON and read the files back for reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, count_distinct, lit

from tillroll import schemas
from tillroll.concurrency import map_concurrently
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.visits import cart_units
from tillroll.plans.totals import union_by_name
from tillroll.shop import JsonShop, Shop
from tillroll.sources.exports import Compression, write_entity_json
from tillroll.sources.outputs import publish

SESSIONS_PER_FILE = 100_000


def run(
    shop: Shop,
    export_folder: str,
    sessions_per_file: int = SESSIONS_PER_FILE,
    compression: Compression = "gzip",
) -> DataFrame:
    """Export all rows unchanged and return the control totals of the written files.

    The files are gzipped unless ``compression`` is ``none``.
    """
    return control_totals(export(shop, export_folder, sessions_per_file, compression))


def export(
    shop: Shop,
    export_folder: str,
    sessions_per_file: int = SESSIONS_PER_FILE,
    compression: Compression = "none",
) -> JsonShop:
    """Publish an export to a new folder, so it cannot contain stale files from earlier runs."""
    with publish(shop.spark, export_folder) as output:

        def write_entity(entity: schemas.Entity) -> None:
            records_per_file = sessions_per_file if entity is schemas.SESSIONS else None
            write_entity_json(
                shop.raw(entity), output.folder, entity, records_per_file, compression
            )

        map_concurrently(shop.spark, write_entity, schemas.ENTITIES)
    return JsonShop(shop.spark, output.folder)


def control_totals(shop: Shop) -> DataFrame:
    """Compute per-entity control totals for detecting data loss between copies of a dataset."""
    # Per entity: (nested array size, amount to sum, timestamp).
    control_columns = {
        "categories": (
            array_size("subcategories"),
            lit(0),
            lit(None).cast(schemas.TIMESTAMP),
        ),
        "products": (array_size("price_history"), "current_stock", "creation_date"),
        "users": (lit(0), lit(0), "registration_date"),
        "transactions": (array_size("items"), "total", "timestamp"),
        "sessions": (array_size("page_views"), cart_units(), "start_time"),
    }

    def compute_totals(entity: schemas.Entity) -> DataFrame:
        entry_count, amount, timestamp = control_columns[entity.name]
        return shop.raw(entity).agg(
            lit(entity.name).alias("entity"),
            count("*").alias("records"),
            count_distinct(entity.key).alias("distinct_keys"),
            sum_or_zero(entry_count).alias("entries"),
            sum_or_zero(amount).cast("double").alias("control_sum"),
            F.max(timestamp).alias("latest"),
        )

    return union_by_name(map(compute_totals, schemas.ENTITIES))
