"""Predict a visitor's next page type with a Markov model that backs off to shorter contexts.

The model is a lookup table. It maps each ``context`` (the previous two, one or zero pages) to the
most frequent next page and that page's relative frequency.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    get,
    min_by,
    posexplode,
    size,
    struct,
)

from tillroll.operators.cleaning import get_latest_sessions
from tillroll.operators.page_flow import page_path
from tillroll.plans.lookup import join_dimension
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize

MEMORY = 2

# Minimum number of observations required to keep a multi-page context.
MIN_SUPPORT = 200


def run(sessions: DataFrame, output_folder: str, cutoff: date) -> DataFrame:
    """Train on sessions before ``cutoff``, save the model and predict the rest with the saved copy.

    Every step after the first is predicted. Reports the accuracy of the model and of a first-order
    baseline that uses only the previous page.
    """
    paths = get_latest_sessions(sessions, "session_date", page_path().alias("path"))
    paths = materialize(paths, "paths")
    is_train = col("session_date") < cutoff
    with publish(sessions.sparkSession, output_folder) as output:
        model = output.write("model", train(steps(paths.filter(is_train))))
        test_steps = steps(paths.filter(~is_train)).filter(col("step_no") > 1)
        predictions = output.write("predictions", predict(model, test_steps))
        output.report(**evaluate(predictions).first().asDict())
    return predictions.drop("baseline_page")


def steps(paths: DataFrame) -> DataFrame:
    """Explode paths into one row per page, with the preceding pages in ``recent``, latest first."""
    pages = paths.select(
        "session_id", "path", posexplode("path").alias("at", "actual_page")
    )
    previous = array([get("path", col("at") - lag) for lag in range(1, MEMORY + 1)])
    return pages.select(
        "session_id",
        (col("at") + 1).alias("step_no"),
        "actual_page",
        previous.alias("recent"),
    )


def train(page_steps: DataFrame) -> DataFrame:
    """Find the most frequent next page (``guess``) per context. Ties go to the lower page type."""
    contexts = array([_context(length) for length in range(MEMORY + 1)])
    counts = (
        page_steps.groupBy("recent", "actual_page")
        .count()
        .select(explode(contexts).alias("context"), "actual_page", "count")
        .groupBy("context", "actual_page")
        .agg(F.sum("count").alias("times"))
    )
    top_page = struct(
        min_by("actual_page", struct(-col("times"), "actual_page")).alias(
            "predicted_page"
        ),
        (F.max("times") / F.sum("times")).alias("confidence"),
    )
    model = counts.groupBy("context").agg(
        top_page.alias("guess"), F.sum("times").alias("support")
    )
    return model.filter((size("context") <= 1) | (col("support") >= MIN_SUPPORT))


def predict(model: DataFrame, page_steps: DataFrame) -> DataFrame:
    """Predict each step's page from the longest matching context in the model."""
    lengths = range(MEMORY, -1, -1)
    for length in lengths:
        lookup = model.select("context", col("guess").alias(f"guess_{length}"))
        with_context = page_steps.withColumn("context", _context(length))
        page_steps = join_dimension(with_context, lookup, ["context"], "left")
    predictions = page_steps.withColumn(
        "guess", coalesce(*(f"guess_{n}" for n in lengths))
    )
    baseline = coalesce("guess_1", "guess_0")["predicted_page"].alias("baseline_page")
    return predictions.select(
        "session_id", "step_no", "actual_page", "guess.*", baseline
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the baseline."""

    def accuracy(prediction_col: str) -> Column:
        return avg(col(prediction_col).eqNullSafe(col("actual_page")).cast("int"))

    return predictions.agg(
        accuracy("predicted_page").alias("accuracy"),
        accuracy("baseline_page").alias("baseline_accuracy"),
    )


def _context(length: int) -> Column:
    return F.slice("recent", 1, length)
