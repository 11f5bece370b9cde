"""Session concurrency metrics. Inputs must be deduplicated by session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.times import from_epoch_microseconds, microseconds
from tillroll.plans.ordered import RunningTotal, scan_in_order
from tillroll.plans.sizes import get_shuffle_partitions
from tillroll.sources.scratch import materialize

_MICROS_PER_HOUR = 3_600_000_000
_HOURS_PER_ROW = 10_000


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Compute the session count, peak concurrency, peak time and mean concurrency per clock hour.

    A session is active over ``[start_time, end_time)``. Sessions without a positive duration and
    hours without an active session are excluded.

    Uses a sweep line: each session emits a +1 and a -1 event, regardless of its duration. Events
    are accumulated within each hour, and the opening count is derived from the hourly net changes.
    """
    start = microseconds(col("start_time"))
    end = microseconds(col("end_time"))
    events = explode(create_map(start, lit(1), end, lit(-1))).alias("at", "change")
    deltas = sessions.filter(end > start).select(events).groupBy("at")
    deltas = deltas.agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
    )
    offset_micros = pmod("at", lit(_MICROS_PER_HOUR))
    deltas = materialize(
        deltas.withColumn("hour", col("at") - offset_micros), "moments"
    )

    running_totals = scan_in_order(
        deltas, ["hour"], ["at"], {"rise": RunningTotal("change")}
    )
    hourly_stats = running_totals.groupBy("hour").agg(
        F.sum("change").alias("net"),
        F.sum(when(offset_micros == 0, col("change")).otherwise(col("starts"))).alias(
            "joined"
        ),
        F.sum(
            col("change").cast("decimal(20)") * (_MICROS_PER_HOUR - offset_micros)
        ).alias("time_added"),
        greatest(
            F.max(_peak_struct(col("rise"), offset_micros)),
            when(F.min(offset_micros) > 0, _peak_struct(lit(0), lit(0))),
        ).alias("peak"),
    )
    carryover = col("carried")
    peak = coalesce("peak", _peak_struct(lit(0), lit(0)))
    active_micros = carryover.cast("decimal(20)") * _MICROS_PER_HOUR + zeroifnull(
        "time_added"
    )
    report = (
        _compute_hourly_carryover(hourly_stats)
        .join(hourly_stats, "hour", "left")
        .select(
            from_epoch_microseconds(col("hour")).alias("hour_start"),
            (carryover + zeroifnull("joined")).alias("sessions"),
            (carryover + peak.rise).alias("peak_sessions"),
            from_epoch_microseconds(col("hour") - peak.earliness).alias("peak_at"),
            (active_micros.cast("double") / _MICROS_PER_HOUR).alias("avg_sessions"),
        )
    )
    return report.filter(col("sessions") > 0)


def _peak_struct(running_delta: Column, offset_micros: Column) -> Column:
    return struct(
        running_delta.cast("long").alias("rise"),
        (-offset_micros).cast("long").alias("earliness"),
    )


def _compute_hourly_carryover(hourly_stats: DataFrame) -> DataFrame:
    """Count the sessions ``carried`` into each ``hour`` that has an event or an active session."""
    hour_window = Window.orderBy("hour")
    closing_count = F.sum("net").over(hour_window)
    last_hour = when(
        closing_count > 0, lead("hour").over(hour_window) - _MICROS_PER_HOUR
    ).otherwise(col("hour"))
    spans = hourly_stats.select(
        "hour", "net", closing_count.alias("open_after"), last_hour.alias("last")
    )
    # Explode in two steps so that a far-future end time is spread across many rows and tasks.
    chunk_starts = explode(
        sequence("hour", "last", lit(_MICROS_PER_HOUR * _HOURS_PER_ROW))
    )
    chunk_end = least("last", col("first") + _MICROS_PER_HOUR * (_HOURS_PER_ROW - 1))
    exploded = spans.withColumn("first", chunk_starts).repartition(
        get_shuffle_partitions(hourly_stats.sparkSession), "first"
    )
    exploded = exploded.withColumn(
        "each", explode(sequence("first", chunk_end, lit(_MICROS_PER_HOUR)))
    )
    net_change = when(col("each") == col("hour"), col("net")).otherwise(0)
    return exploded.select(
        col("each").alias("hour"), (col("open_after") - net_change).alias("carried")
    )
