"""Conversion funnel reports, overall and by device and referrer.

Reports are derived from ``aggregate_traffic``, a summary of a few hundred rows, so a job that
builds several of them scans the sessions only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    inline,
    lag,
    lit,
    nullifzero,
    posexplode,
    row_number,
    struct,
    when,
)

from tillroll.functions.numbers import (
    RoundingMode,
    percentage,
    rounded_mean,
    sum_or_zero,
)
from tillroll.plans.ranking import order_by_measure_desc
from tillroll.vocabulary import ABANDONED, CONVERTED, is_converted

# The four funnel stages as short keys, display names for the review, and chart labels.
STAGE_KEYS = ("started", "viewed", "carted", "purchased")
STAGE_NAMES = (
    "Sessions Started",
    "Products Viewed",
    "Added to Cart",
    "Completed Purchase",
)
STAGE_LABELS = (
    "1. Sessions Started",
    "2. Products Viewed",
    "3. Added to Cart",
    "4. Purchased",
)

# Conversion breakdown dimensions, mapped to their source columns.
CHANNELS = {"device": "device_type", "referrer": "referrer"}
DIMENSIONS = {**CHANNELS, "status": "conversion_status"}

UNKNOWN = "unknown"


def aggregate_traffic(session_rows: DataFrame, min_page_views: int = 2) -> DataFrame:
    """Aggregate ``sessions`` and total ``seconds`` by device, referrer, status and ``viewed``."""
    viewed = col("page_views_count") >= min_page_views
    return session_rows.groupBy(*DIMENSIONS.values(), viewed.alias("viewed")).agg(
        count("*").alias("sessions"), sum_or_zero("duration").alias("seconds")
    )


def sessions_where(condition: Column) -> Column:
    """Build an aggregate that counts the sessions matching ``condition`` in a traffic summary."""
    return sum_or_zero(when(condition, col("sessions")))


def stage_name_column(names: Sequence[str]) -> Column:
    """Look up the stage name for each row's ``stage_no``."""
    return element_at(lit(list(names)), col("stage_no"))


def stage_counts(traffic: DataFrame) -> DataFrame:
    """Return exactly four rows with ``stage_no``, its ``sessions`` and the total ``started``.

    Stage conditions are evaluated independently, so a later stage can exceed an earlier one.
    """
    carted = col("conversion_status").isin(ABANDONED, CONVERTED)
    stage_conditions = [lit(True), col("viewed"), carted, is_converted()]
    counts = traffic.agg(array(*map(sessions_where, stage_conditions)).alias("counts"))
    stages = counts.select(posexplode("counts"), col("counts")[0].alias("started"))
    return stages.select(
        (col("pos") + 1).alias("stage_no"), col("col").alias("sessions"), "started"
    )


def conversion_funnel(traffic: DataFrame) -> DataFrame:
    """Return the session count at each stage and its percentage of all sessions."""
    return stage_counts(traffic).select(
        "stage_no",
        stage_name_column(STAGE_NAMES).alias("stage"),
        "sessions",
        percentage(col("sessions"), col("started"), 1).alias("percent"),
    )


def funnel_per_100k(traffic: DataFrame) -> DataFrame:
    """Scale the funnel to 100,000 started sessions, rounding down."""
    scaled = call_function("div", col("sessions") * 100_000, nullifzero("started"))
    return stage_counts(traffic).select(
        "stage_no",
        stage_name_column(STAGE_LABELS).alias("stage"),
        scaled.alias("per_100k"),
    )


def funnel_drop_off(traffic: DataFrame) -> DataFrame:
    """Return the scaled funnel with drop-off per stage and overall conversion on the last stage."""
    window = Window.orderBy("stage_no")
    current = col("per_100k")
    previous = col("before")
    first = col("first")
    funnel = funnel_per_100k(traffic).withColumns(
        {"before": lag(current).over(window), "first": F.first(current).over(window)}
    )
    is_last = col("stage_no") == len(STAGE_LABELS)
    return funnel.select(
        "stage_no",
        "stage",
        "per_100k",
        percentage(previous - current, previous, 1).alias("drop_pct"),
        when(is_last, percentage(current, first, 2)).alias("overall_pct"),
    )


def conversion_breakdown(
    traffic: DataFrame,
    dimensions: Mapping[str, str] = DIMENSIONS,
    missing: str = "",
    places: int = 2,
) -> DataFrame:
    """Return sessions and conversion rate per dimension value, ranked by the unrounded rate."""
    dimension_values = [
        struct(
            lit(name).alias("dimension"), coalesce(column, lit(missing)).alias("value")
        )
        for name, column in dimensions.items()
    ]
    counts = (
        traffic.select(inline(array(dimension_values)), "conversion_status", "sessions")
        .groupBy("dimension", "value")
        .agg(
            F.sum("sessions").alias("total"),
            sessions_where(is_converted()).alias("conversions"),
        )
    )
    conversions = col("conversions")
    total = col("total")
    rank_window = Window.partitionBy("dimension").orderBy(
        desc(conversions / total), "value"
    )
    return counts.select(
        "dimension",
        "value",
        row_number().over(rank_window).alias("rank"),
        total.alias("sessions"),
        "conversions",
        percentage(conversions, total, places).alias("conversion_rate"),
    )


def channel_performance(traffic: DataFrame) -> DataFrame:
    """Return conversion rates by device and by referrer, formatted for the chart."""
    return conversion_breakdown(traffic, CHANNELS, missing=UNKNOWN, places=1)


def device_share(traffic: DataFrame) -> DataFrame:
    """Return each device type's session count and share of all sessions, in descending order."""
    device = coalesce("device_type", lit(UNKNOWN)).alias("device_type")
    devices = traffic.groupBy(device).agg(F.sum("sessions").alias("sessions"))
    with_total = devices.withColumn(
        "whole", F.sum("sessions").over(Window.partitionBy())
    )
    share = percentage(col("sessions"), col("whole"), 1).alias("percentage")
    shares = with_total.select("device_type", "sessions", share)
    return shares.orderBy(order_by_measure_desc("sessions", "device_type"))


def device_conversion(sessions: DataFrame) -> DataFrame:
    """Return conversion rate and mean duration per device type, highest rate first.

    Takes cleaned sessions rather than a traffic summary.
    """
    total = count("*")
    conversions = count_if(is_converted())
    devices = sessions.groupBy("device_type").agg(
        total.alias("total_sessions"),
        conversions.alias("conversions"),
        percentage(conversions, total, 2, RoundingMode.UP).alias("conversion_rate"),
        rounded_mean("duration_seconds", 0, RoundingMode.UP)
        .cast("long")
        .alias("avg_duration_seconds"),
    )
    return devices.orderBy(order_by_measure_desc("conversion_rate", "device_type"))
