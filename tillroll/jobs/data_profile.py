"""Profile the five raw entities to identify data quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.operators.profiling import profile
from tillroll.plans.totals import union_by_name
from tillroll.schemas import ENTITIES
from tillroll.shop import Shop
from tillroll.sources.outputs import publish


def run(shop: Shop, output_folder: str) -> DataFrame:
    """Publish and return the null, empty, padded and distinct value counts for each field.

    All input rows are counted, including duplicates and older versions.
    """
    profiles = union_by_name(
        profile(shop.raw(entity), map_key="product_id").select(
            lit(entity.name).alias("entity"), "*"
        )
        for entity in ENTITIES
    )
    with publish(shop.spark, output_folder) as output:
        return output.write("profile", profiles)
