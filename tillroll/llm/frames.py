"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillroll.plans.sizes import get_shuffle_partitions


def document_key() -> Column:
    """Return a non-null key that identifies a document even if its id is null or duplicated.

    Keys sort by id, with null ids last. Rows with the same id and text have the same key.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def deterministic_sample(df: DataFrame, key: str, target_rows: int) -> DataFrame:
    """Return a deterministic sample of about ``target_rows`` rows, or all rows if there are fewer."""
    return df.filter(deterministic_uniform(key) < target_rows / max(df.count(), 1))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a plain column into a lambda, where it is evaluated per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def add_shuffled_row_number(
    df: DataFrame, key: str, row_id: Column, output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per non-null key, in a deterministic shuffled order.

    Each key's rows are hashed into as many buckets as there are shuffle partitions. Buckets are
    numbered independently and offset by the row counts of the preceding buckets, so no single task
    has to process a whole key. ``df`` is read twice.
    """
    bucket = pmod(xxhash64(row_id), lit(get_shuffle_partitions(df.sparkSession)))
    bucketed = df.select(
        col(key).alias("key"),
        bucket.alias("lot"),
        row_id.alias("identity"),
        struct("*").alias("row"),
    )
    running_count = F.sum("count").over(Window.partitionBy("key").orderBy("lot"))
    buckets = bucketed.groupBy("key", "lot").count()
    buckets = buckets.select(
        "key", "lot", (running_count - col("count")).alias("before")
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("key", "lot").orderBy("identity")
    )
    numbered_row = col("row").withField(
        output_col, col("before") + bucket_row_number - 1
    )
    return (
        bucketed.join(buckets, ["key", "lot"])
        .select(numbered_row.alias("row"))
        .select("row.*")
    )
