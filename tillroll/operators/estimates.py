"""Low-cost approximate metrics with known error, computed from bounded sketches and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    xxhash64,
)

from tillroll.functions.times import format_year_month
from tillroll.operators import funnel
from tillroll.operators.cleaning import get_latest_sessions
from tillroll.operators.customers import PERCENTILES
from tillroll.operators.page_flow import product_views

# A visitor sketch has 2**14 registers: at most 16 KB, for a standard error of 0.8%.
VISITOR_SKETCH_BITS = 14


def approx_spend_percentiles(
    customers: DataFrame,
    percentiles: tuple[int, ...] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate customer spend at each percentile, with a rank error of at most n / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("total_spent").cast("double"), fractions, accuracy
    )
    summary = customers.agg(count("*").alias("customers"), quantiles.alias("spends"))
    estimates = inline(arrays_zip(lit(list(percentiles)), "spends"))
    exploded = summary.select("customers", estimates.alias("percentile", "spend"))
    return exploded.select("percentile", "customers", "spend")


def daily_visitor_sketches(sessions: DataFrame) -> DataFrame:
    """Return the session count and a HyperLogLog ``sketch`` of user IDs per day and referrer."""
    # Hash first so that empty IDs are counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), VISITOR_SKETCH_BITS)
    return sessions.groupBy(col("session_date").alias("day"), "referrer").agg(
        count("*").alias("sessions"), sketch.alias("sketch")
    )


def approx_unique_visitors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct visitors per referrer by day, month and overall."""
    day = col("day")
    periods = {
        "day": day.cast("string"),
        "month": format_year_month(day),
        "all": lit("all"),
    }
    grains = [
        struct(lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    visitors = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.select(inline(array(grains)), "referrer", "sessions", "sketch")
        .groupBy("grain", "period", "referrer")
        .agg(F.sum("sessions").alias("sessions"), visitors.alias("visitors"))
    )


def approx_top_viewed_products(
    sessions: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return products with an estimated share of product views of at least 1 / ``inverse_support``.

    A frequent-items sketch tracks ten times as many products as can qualify. It never
    underestimates, so there are no false negatives, and it overestimates by less than a third of
    the threshold.
    """
    session_products = get_latest_sessions(
        sessions, product_views()["product_id"].alias("products")
    )
    views = session_products.select(explode("products").alias("product_id"))
    top_k = call_function(
        "approx_top_k",
        col("product_id"),
        lit(2 * inverse_support),
        lit(10 * inverse_support),
    )
    summary = views.agg(top_k.alias("leaders"), count("*").alias("total_views"))
    estimates = summary.select(
        inline("leaders").alias("product_id", "estimated_views"), "total_views"
    )
    return estimates.filter(
        col("estimated_views") * inverse_support >= col("total_views")
    )


def sampled_funnel(
    session_rows: DataFrame, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Estimate the funnel from a uniform sample: the sessions with the lowest seeded key hashes."""
    sample = session_rows.orderBy(xxhash64(lit(seed), "row_key"), "row_key").limit(size)
    return funnel.stage_counts(funnel.aggregate_traffic(sample)).select(
        funnel.stage_name_column(funnel.STAGE_KEYS).alias("stage"),
        col("started").alias("sample_size"),
        try_divide(col("sessions") * 100, "started").alias("percent"),
    )
