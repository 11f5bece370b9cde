"""Order line extraction and catalog enrichment. Transactions and products must be deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from tillroll.plans.lookup import join_dimension


def explode_records(df: DataFrame, array_col: str, *keep_cols: str) -> DataFrame:
    """Explode an array of structs into rows of ``keep_cols``, ``line_no`` and the struct fields."""
    exploded = df.select(*keep_cols, posexplode(array_col).alias("at", "entry"))
    return exploded.select(*keep_cols, (col("at") + 1).alias("line_no"), "entry.*")


def transaction_items(transactions: DataFrame) -> DataFrame:
    """Return one row per order line. Orders without items produce no rows."""
    return explode_records(
        transactions, "items", "transaction_id", "user_id", "timestamp"
    )


def prune_item_fields(*fields: str) -> Column:
    """Project ``items`` to the given fields.

    Without this, Spark reads every nested field when more than one is used after an explode.
    """
    return arrays_zip(*(col("items")[field].alias(field) for field in fields)).alias(
        "items"
    )


def with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` and ``category_id``, dropping lines with no matching product."""
    lookup = products.select(
        "product_id", col("name").alias("product_name"), "category_id"
    )
    return join_dimension(lines, lookup, ["product_id"])


def with_categories(
    df: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``category_name``, dropping rows with no matching category unless ``how`` is ``left``."""
    lookup = categories.select("category_id", col("name").alias("category_name"))
    return join_dimension(df, lookup, ["category_id"], how)
