"""Predict each customer's spend over a future horizon, as a forward-looking lifetime value."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tillroll.functions.numbers import log_scale, sum_or_zero
from tillroll.plans.totals import union_by_name
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize

# Lookback windows in days. They are fixed so that features mean the same in training and
# inference, even though more history is available at inference time.
SPANS = (10, 25, 50)

FEATURES = (
    "days_away",
    "order_value",
    *(f"{measure}_{days}" for days in SPANS for measure in ("orders", "spend")),
)

# ln(1 + spend) at the maximum value of the money type.
_CEILING = 37.0


def run(
    transactions: DataFrame,
    output_folder: str,
    cutoff: date,
    horizon: timedelta = timedelta(days=20),
) -> DataFrame:
    """Predict spend over the ``horizon`` starting at ``cutoff`` for customers with prior orders.

    The model is trained on a snapshot taken one horizon before the cutoff, then saved and reloaded
    for prediction. Reports its error and that of the best constant baseline.
    """
    orders = transactions.dropna(subset=["user_id", "transaction_date"])
    daily = orders.groupBy("user_id", col("transaction_date").alias("day")).agg(
        count("*").alias("orders"), sum_or_zero("total").alias("spend")
    )
    daily = materialize(daily, "customer-days")
    with publish(transactions.sparkSession, output_folder) as output:
        train(build_customer_snapshot(daily, cutoff - horizon, horizon)).save(
            output.path("model")
        )
        model = PipelineModel.load(output.path("model"))
        predictions = output.write(
            "predictions",
            predict(model, build_customer_snapshot(daily, cutoff, horizon)),
        )
        output.report(**evaluate(predictions).first().asDict())
    return predictions


def build_customer_snapshot(
    daily: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Compute ``FEATURES``, ``past_spend`` and future ``actual_spend`` per existing customer."""
    days_ago = datediff(lit(cutoff), "day")

    def sum_if(measure: str, condition: Column) -> Column:
        return sum_or_zero(when(condition, col(measure)))

    past_orders = sum_if("orders", days_ago > 0)
    past_spend = sum_if("spend", days_ago > 0)
    customers = daily.groupBy("user_id").agg(
        past_orders.alias("past_orders"),
        past_spend.alias("past_spend"),
        sum_if("spend", days_ago.between(1 - horizon.days, 0)).alias("actual_spend"),
        log_scale(least(F.min(when(days_ago > 0, days_ago)), lit(max(SPANS)))).alias(
            "days_away"
        ),
        log_scale(try_divide(past_spend, past_orders)).alias("order_value"),
        *(
            log_scale(sum_if(measure, days_ago.between(1, days))).alias(
                f"{measure}_{days}"
            )
            for days in SPANS
            for measure in ("orders", "spend")
        ),
    )
    return customers.filter(col("past_orders") > 0)


def train(customers: DataFrame) -> PipelineModel:
    """Fit ln(1 + spend) by ridge regression, in one pass over the customers.

    An all-zero example is added, so the model predicts zero spend if there is not enough history.
    """
    labeled = customers.select(*FEATURES, log_scale(col("actual_spend")).alias("label"))
    dummy_row = customers.sparkSession.range(1, numPartitions=1)
    examples = union_by_name(
        [labeled, dummy_row.select([lit(0.0).alias(name) for name in labeled.columns])]
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(solver="normal", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(materialize(examples, "spend-examples"))


def predict(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Return each customer's past, actual and predicted spend."""
    clipped_log_spend = least(greatest("prediction", lit(0.0)), lit(_CEILING))
    return model.transform(customers).select(
        "user_id",
        "past_spend",
        "actual_spend",
        F.round(expm1(clipped_log_spend), 2).alias("predicted_spend"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the log-scale RMSE of the model and of the best constant baseline."""
    actual = log_scale(col("actual_spend"))
    error = log_scale(col("predicted_spend")) - actual
    return predictions.agg(
        sqrt(avg(error * error)).alias("error"),
        stddev_pop(actual).alias("baseline_error"),
    )
