"""Customer value reports: top spenders, frequency bands, lifetime value and spend percentiles.

A customer is a distinct ``user_id`` in the transactions, including null; users with no orders are
excluded. Every report is derived from ``customer_totals``, which a job computes once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    desc_nulls_last,
    floor,
    lit,
    try_divide,
    when,
)

from tillroll.functions.numbers import (
    RoundingMode,
    percentage,
    rounded_mean,
    rounded_ratio,
    sum_or_zero,
)
from tillroll.functions.text import first_match
from tillroll.plans.ranking import order_by_measure_desc
from tillroll.plans.totals import DEPTH, aggregate_with_totals

# Purchase frequency bands as inclusive (min, max) order counts. Any other count maps to "Other".
FREQUENCY_BANDS = {
    "One-time Buyers (1)": (1, 1),
    "Occasional (2-5)": (2, 5),
    "Regular (6-15)": (6, 15),
    "Loyal (16+)": (16, 999),
}

# Customer tier thresholds, highest first: minimum lifetime value and minimum spend percentile.
VALUE_TIERS = {"Platinum": 1000, "Gold": 500, "Silver": 100}
PERCENTILE_TIERS = {"Platinum": 90, "Gold": 75, "Silver": 50}
LOWEST_TIER = "Bronze"

PERCENTILES = (25, 50, 75, 90)

# Spend is ranked within buckets of this width, each holding at most 10,000 distinct amounts.
_SPEND_BUCKET_WIDTH = 100

# Result type of ``rounded_ratio`` at two decimal places.
_ROUNDED_AMOUNT_TYPE = "decimal(23,2)"


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate deduplicated batch or streaming transactions to one row per customer.

    ``priced_orders`` counts orders with a non-null total; ``total_spent`` is 0 if there are none.
    """
    return transactions.groupBy("user_id").agg(
        count("*").alias("order_count"),
        count("total").alias("priced_orders"),
        sum_or_zero("total").alias("total_spent"),
        sum_or_zero("discount").alias("total_discount"),
        F.min("timestamp").alias("first_purchase"),
        F.max("timestamp").alias("last_purchase"),
    )


def top_customers(customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by spend. Spend is null, not 0, if there are no priced orders."""
    spent = col("total_spent")
    priced_orders = col("priced_orders")
    spenders = customers.withColumn("total_spent", when(priced_orders > 0, spent))
    top_spenders = spenders.orderBy(
        order_by_measure_desc("total_spent", "user_id")
    ).limit(limit)
    return top_spenders.select(
        "user_id",
        col("order_count").alias("total_orders"),
        "total_spent",
        rounded_ratio(spent, priced_orders, 2, RoundingMode.UP).alias(
            "avg_order_value"
        ),
    )


def frequency_segments(
    customers: DataFrame, bands: Mapping[str, tuple[int, int]] = FREQUENCY_BANDS
) -> DataFrame:
    """Aggregate customers and revenue by frequency band, in band order, with a grand total row."""
    orders = col("order_count")
    band = first_match(
        [(name, orders.between(*bounds)) for name, bounds in bands.items()], "Other"
    )
    aggregated = aggregate_with_totals(
        customers.withColumn("segment", band),
        [["segment"]],
        count(orders).alias("customer_count"),
        sum_or_zero("total_spent").alias("total_revenue"),
        rounded_mean("order_count", 1).alias("mean_orders"),
        rounded_mean("total_spent", 2).alias("mean_spend"),
    )
    is_band = col(DEPTH) > 0
    return aggregated.select(
        when(is_band, col("segment")).otherwise("TOTAL").alias("segment"),
        "customer_count",
        "total_revenue",
        when(is_band, col("mean_orders")).alias("avg_purchases_per_customer"),
        when(is_band, col("mean_spend")).alias("avg_customer_value"),
    ).orderBy(band_sort_key(bands))


def band_sort_key(bands: Mapping[str, tuple[int, int]] = FREQUENCY_BANDS) -> Column:
    """Return the sort key for the rows of ``frequency_segments``."""
    return array_position(lit([*bands, "Other", "TOTAL"]), col("segment"))


def with_lifetime_value(
    customers: DataFrame, tiers: Mapping[str, int] = VALUE_TIERS
) -> DataFrame:
    """Add ``avg_order_value``, ``clv_score`` and ``customer_segment``.

    The score is the mean order value times the order count, so null order totals are imputed
    with the customer's mean. The tier is assigned from the unrounded score.
    """
    spent = col("total_spent")
    n_priced = col("priced_orders")
    scaled = spent * col("order_count")
    rules = [
        (tier, (n_priced > 0) & (scaled >= n_priced * cutoff))
        for tier, cutoff in tiers.items()
    ]

    def extrapolate_spend(n_orders: Column) -> Column:
        # Exact division is slow, so skip it when the counts are equal and the result is the spend.
        counts_match = (n_priced > 0) & (n_orders == n_priced)
        extrapolated = rounded_ratio(spent * n_orders, n_priced, 2)
        return when(counts_match, spent.cast(_ROUNDED_AMOUNT_TYPE)).otherwise(
            extrapolated
        )

    return customers.withColumns(
        {
            "avg_order_value": extrapolate_spend(lit(1)),
            "clv_score": extrapolate_spend(col("order_count")),
            "customer_segment": first_match(rules, LOWEST_TIER),
        }
    )


def customer_lifetime_value(
    customers: DataFrame, limit: int = 15, tiers: Mapping[str, int] = VALUE_TIERS
) -> DataFrame:
    """Return the top customers by lifetime value, with tier and first and last purchase times."""
    scored = with_lifetime_value(customers, tiers).select(
        "user_id",
        "order_count",
        "total_spent",
        "avg_order_value",
        "clv_score",
        "customer_segment",
        "first_purchase",
        "last_purchase",
    )
    return scored.orderBy(order_by_measure_desc("clv_score", "user_id")).limit(limit)


def clv_segment_summary(
    customers: DataFrame, tiers: Mapping[str, int] = VALUE_TIERS
) -> DataFrame:
    """Aggregate customer count, revenue and mean unrounded score by lifetime value tier."""
    scaled = (col("total_spent") * col("order_count")).cast("double")
    segments = (
        with_lifetime_value(customers, tiers)
        .groupBy(col("customer_segment").alias("segment"))
        .agg(
            count("*").alias("customer_count"),
            F.sum("total_spent").alias("total_revenue"),
            avg(try_divide(scaled, "priced_orders")).alias("avg_clv"),
        )
    )
    return segments.orderBy(order_by_measure_desc("total_revenue", "segment"))


def spend_percentiles(
    customers: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Return a single row with the ``customers`` count and exact spend percentiles (``p25`` etc.).

    Percentile p is the spend at sorted index floor(n * p / 100), without interpolation. Unlike the
    built-in exact percentiles, this never collects all spend values in one task.
    """
    cutoffs = [
        F.min(when(_reaches_percentile(p), col("total_spent"))).alias(f"p{p}")
        for p in percentiles
    ]
    return _rank_spends(customers).agg(
        sum_or_zero("customers").alias("customers"), *cutoffs
    )


def percentile_segments(
    customers: DataFrame, tiers: Mapping[str, int] = PERCENTILE_TIERS
) -> DataFrame:
    """Return spend percentile tiers, highest first, with their shares of customers and revenue."""
    rules = [
        (tier, _reaches_percentile(percentile)) for tier, percentile in tiers.items()
    ]
    tiered = _rank_spends(customers).withColumn(
        "segment", first_match(rules, LOWEST_TIER)
    )
    segments = tiered.groupBy("segment").agg(
        when(col("segment") != LOWEST_TIER, F.min("total_spent")).alias("threshold"),
        F.sum("customers").alias("customer_count"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("orders") / F.sum("customers")).alias("avg_orders"),
    )
    grand_totals = {
        "all_customers": F.sum("customer_count").over(Window.partitionBy()),
        "all_revenue": F.sum("total_revenue").over(Window.partitionBy()),
    }
    shares = {
        "customer_pct": percentage(col("customer_count"), col("all_customers"), 1),
        "revenue_pct": percentage(col("total_revenue"), col("all_revenue"), 1),
    }
    report = segments.withColumns(grand_totals).withColumns(shares).drop(*grand_totals)
    return report.orderBy(desc_nulls_last("threshold"))


def _rank_spends(customers: DataFrame) -> DataFrame:
    """Return cumulative (``up_to_here``) and total (``everyone``) customer counts per spend value.

    Each spend bucket is ranked independently, so only one row per bucket goes through the
    single-partition window. A million buckets would require revenue above 10**13.
    """
    spends = customers.groupBy("total_spent").agg(
        count("*").alias("customers"),
        F.sum("order_count").alias("orders"),
        F.sum("total_spent").alias("revenue"),
    )
    spends = spends.withColumn("range", floor(col("total_spent") / _SPEND_BUCKET_WIDTH))
    buckets = spends.groupBy("range").agg(F.sum("customers").alias("inside"))
    buckets = buckets.select(
        "range",
        (F.sum("inside").over(Window.orderBy("range")) - col("inside")).alias("below"),
        F.sum("inside").over(Window.partitionBy()).alias("everyone"),
    )
    running_count = F.sum("customers").over(
        Window.partitionBy("range").orderBy("total_spent")
    )
    return spends.join(buckets, "range").withColumn(
        "up_to_here", col("below") + running_count
    )


def _reaches_percentile(percentile: int) -> Column:
    """Check whether a ranked spend is at least the value at index floor(n * percentile / 100)."""
    return col("up_to_here") * 100 > col("everyone") * percentile
