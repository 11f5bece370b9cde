"""Forecast daily unit demand per category for purchase planning.

Daily sales in a single category are too sparse to estimate weekly seasonality, so the forecast is
top-down: total demand is a recent level times a weekday factor, allocated by category share. The
level and factors are medians, so short promotional spikes are not projected forward.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    inline,
    lit,
    median,
    nullifzero,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.lines import prune_item_fields, with_products
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize

# Lookback windows before the cutoff: one for shares and weekday factors, one for the level.
HISTORY_DAYS = 70
LEVEL_DAYS = 28

_DAYS_PER_WEEK = 7


def run(
    transactions: DataFrame,
    products: DataFrame,
    output_folder: str,
    cutoff: date,
    horizon: int = 20,
) -> DataFrame:
    """Publish and return a ``horizon``-day forecast from ``cutoff`` per category with past sales.

    Reports the RMSE of the forecast and of two baselines: repeating each category's last week,
    and its daily mean.
    """
    daily_units = materialize(
        aggregate_daily_units(transactions, products, cutoff), "category-days"
    )
    with publish(transactions.sparkSession, output_folder) as output:
        history = daily_units.filter(col("day_no") < 0)
        model = output.write_all(
            weekdays=estimate_weekday_units(history),
            categories=summarize_category_history(history),
        )
        predictions = forecast(model["weekdays"], model["categories"], horizon)
        with_actuals = predictions.join(
            daily_units, ["category_id", "day_no"], "left"
        ).select(
            "category_id",
            date_add(lit(cutoff), col("day_no")).alias("day"),
            zeroifnull("units").alias("actual_units"),
            "predicted_units",
            "last_week",
            "mean_day",
        )
        with_actuals = output.write("forecast", with_actuals)
        output.report(**evaluate(with_actuals).first().asDict())
    return with_actuals.drop("last_week", "mean_day")


def aggregate_daily_units(
    transactions: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Sum the ``units`` sold per category and ``day_no``, which is 0 on the cutoff date."""
    day_no = datediff("transaction_date", lit(cutoff)).alias("day_no")
    line_items = transactions.select(
        day_no, inline(prune_item_fields("product_id", "quantity"))
    )
    sales = line_items.filter(col("quantity") > 0).groupBy("product_id", "day_no")
    sales = with_products(sales.agg(F.sum("quantity").alias("units")), products)
    return (
        sales.groupBy("category_id", "day_no")
        .agg(F.sum("units").alias("units"))
        .dropna()
    )


def estimate_weekday_units(history: DataFrame) -> DataFrame:
    """Estimate total ``expected`` units per ``weekday``, where 0 is the cutoff's weekday.

    Days without sales count as zero; days before the first sale are excluded.
    """
    first_day = history.agg(greatest(F.min("day_no"), lit(-HISTORY_DAYS))).scalar()
    calendar = history.sparkSession.range(-HISTORY_DAYS, 0, numPartitions=1)
    daily = history.select("day_no", "units").union(calendar.select("id", lit(0)))
    daily = (
        daily.filter(col("day_no") >= -HISTORY_DAYS)
        .groupBy("day_no")
        .agg(F.sum("units").alias("all"))
    )
    daily = daily.withColumn("units", when(col("day_no") >= first_day, col("all")))

    # Only 70 rows remain, so the unpartitioned windows are cheap.
    weekday_median = median("units").over(Window.partitionBy(_weekday()))
    ratio_to_median = when(col("day_no") >= -LEVEL_DAYS, try_divide("units", "usual"))
    level = coalesce(median(ratio_to_median).over(Window.partitionBy()), lit(1.0))
    overall_mean = avg("units").over(Window.partitionBy())
    # A zero or null median means sales are too sparse to estimate a weekday effect.
    expected = coalesce(nullifzero("usual") * level, overall_mean, lit(0.0))
    weekdays = daily.withColumn("usual", weekday_median).withColumn(
        "expected", expected
    )
    return weekdays.filter(col("day_no") >= -_DAYS_PER_WEEK).select(
        _weekday(), "expected"
    )


def summarize_category_history(history: DataFrame) -> DataFrame:
    """Compute each category's unit ``share``, daily mean and last ``week`` of daily units."""

    def sum_units(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("units")))

    recent_units = sum_units(col("day_no") >= -HISTORY_DAYS)
    categories = history.groupBy("category_id").agg(
        (recent_units / HISTORY_DAYS).alias("mean_day"),
        array(
            *(sum_units(col("day_no") == day) for day in range(-_DAYS_PER_WEEK, 0))
        ).alias("week"),
    )
    overall_mean = history.agg(recent_units / HISTORY_DAYS).scalar()
    return categories.withColumn(
        "share", zeroifnull(try_divide("mean_day", overall_mean))
    )


def forecast(weekdays: DataFrame, categories: DataFrame, horizon: int) -> DataFrame:
    """Return ``predicted_units`` and both baselines per category and ``day_no``."""
    days = categories.withColumn("day_no", explode(sequence(lit(0), lit(horizon - 1))))
    return (
        days.select("*", _weekday())
        .join(broadcast(weekdays), "weekday")
        .select(
            "category_id",
            "day_no",
            (col("expected") * col("share")).alias("predicted_units"),
            get("week", col("weekday")).alias("last_week"),
            "mean_day",
        )
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast (``error``) and of each baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_units")) ** 2))

    return predictions.agg(
        rmse("predicted_units").alias("error"),
        rmse("last_week").alias("last_week_error"),
        rmse("mean_day").alias("mean_day_error"),
    )


def _weekday() -> Column:
    return pmod("day_no", lit(_DAYS_PER_WEEK)).cast("int").alias("weekday")
