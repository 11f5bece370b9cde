"""Merge a delivery of changed and new products into the stored catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.plans.ranking import first_per_key
from tillroll.schemas import PRODUCTS
from tillroll.sources import deliveries, store
from tillroll.sources.outputs import publish


def create_catalog(products: DataFrame, store_folder: str) -> None:
    """Create or overwrite the stored catalog. Expects one row per product."""
    catalog = store.entity_table(products.sparkSession, store_folder, PRODUCTS)
    catalog.replace(products.select(PRODUCTS.fields.names))


def run(spark: SparkSession, delivery: str, store_folder: str) -> DataFrame:
    """Upsert the delivery and return the catalog, with the ``action`` taken for each product.

    Each product's latest record replaces its entire row (``updated``) or adds one (``inserted``).
    All other products are marked ``kept``. Invalid records are quarantined. Readers see the
    previous catalog version until the merge completes.
    """
    catalog = store.entity_table(spark, store_folder, PRODUCTS)
    existing_products = catalog.read().select(
        "product_id", lit("updated").alias("action")
    )
    accepted, rejected = deliveries.ingest_delivery(spark, delivery, PRODUCTS)
    latest_records = first_per_key(
        accepted, ["product_id"], deliveries.latest_delivery_order()
    )
    actions = latest_records.select("product_id").join(
        existing_products, "product_id", "left"
    )

    with publish(spark, store.load_log_path(store_folder, "products")) as output:
        written = output.write_all(
            quarantine=rejected, actions=actions.fillna({"action": "inserted"})
        )
        catalog.merge(latest_records.select(PRODUCTS.fields.names))
    return (
        catalog.read()
        .join(written["actions"], "product_id", "left")
        .fillna({"action": "kept"})
    )
