"""Time from first to repeat purchase. Transactions must be deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, desc, product, when

from tillroll.plans.ranking import top_per_key


def repeat_purchase_curve(transactions: DataFrame) -> DataFrame:
    """Estimate ``repeat_share``, the share of buyers with a second order within ``wait_days``.

    This is a Kaplan-Meier estimate: buyers with no second order are right-censored at the latest
    order date and count as ``at_risk`` only until then, so recent buyers do not bias it downward.
    """
    orders = transactions.select(
        "user_id", col("timestamp").cast("date").alias("day")
    ).dropna()
    max_date = orders.agg(F.max("day")).scalar()
    buyers = top_per_key(orders, ["user_id"], ["day"], 2).groupBy("user_id")
    buyers = buyers.agg(
        F.min("day").alias("first"), when(count("*") > 1, F.max("day")).alias("second")
    )
    wait_days = datediff(coalesce("second", max_date), "first").alias("wait_days")
    event_counts = buyers.select(wait_days, "second").groupBy("wait_days")
    event_counts = event_counts.agg(
        count("*").alias("buyers"), count("second").alias("returned")
    )

    # There is at most one row per day of order history, so single-partition windows are safe.
    at_risk = F.sum("buyers").over(Window.orderBy(desc("wait_days")))
    survival = product(1 - col("returned") / col("at_risk")).over(
        Window.orderBy("wait_days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "wait_days",
        "at_risk",
        "returned",
        (col("buyers") - col("returned")).alias("not_returned"),
        (1 - survival).alias("repeat_share"),
    )
