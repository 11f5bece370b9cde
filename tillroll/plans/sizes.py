"""Size and skew checks for choosing between a simple plan and a more parallel one.

The choice never affects results. Thresholds can be overridden in the Spark configuration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Keys with at most this many rows are not worth splitting across tasks.
HOT_KEY_ROWS = "spark.tillroll.hotKeyRows"

# Maximum row count for broadcasting a table with a few numeric columns.
BROADCAST_ROWS = "spark.tillroll.broadcastRows"

DEFAULT_LIMITS = {HOT_KEY_ROWS: 100_000, BROADCAST_ROWS: 2_000_000}

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS = 400


def limit(spark: SparkSession, config_key: str) -> int:
    """Return the configured threshold for ``config_key``, or its default."""
    return int(spark.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more rows than both ``HOT_KEY_ROWS`` and the average partition.

    Only a small sample of the keys is shuffled. Keys within about 10% of the threshold may be
    misclassified, but either plan performs well in that range.
    """
    spark = df.sparkSession
    threshold = limit(spark, HOT_KEY_ROWS)
    fraction = _SAMPLED_ROWS / max(threshold, _SAMPLED_ROWS)
    key_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
    )
    max_count, total = key_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
    return max_count > max(threshold * fraction, total / get_shuffle_partitions(spark))
