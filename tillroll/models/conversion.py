"""Predict a session's conversion probability from its first three page views."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    try_divide,
)

from tillroll.operators.cleaning import get_latest_sessions
from tillroll.plans.totals import union_by_name
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize
from tillroll.vocabulary import is_converted

PAGES_SEEN = 3

# The only inputs the model may use. All are categorical; ``opening_n`` is the first n pages.
_VISITOR = ("device_type", "device_os", "device_browser", "referrer")
_OPENINGS = tuple(f"opening_{num_pages}" for num_pages in range(1, PAGES_SEEN + 1))
FEATURES = (*_VISITOR, "time_of_day", *_OPENINGS)


def run(sessions: DataFrame, output_folder: str, cutoff: date) -> DataFrame:
    """Train on sessions before ``cutoff``, then save and reload the model to score the rest.

    Returns ``session_id``, ``converted`` and ``probability``, and reports evaluation metrics.
    """
    session_features = materialize(features(sessions), "visit-features")
    is_train = col("session_date") < cutoff
    with publish(sessions.sparkSession, output_folder) as output:
        train(session_features.filter(is_train)).save(output.path("model"))
        model = PipelineModel.load(output.path("model"))
        scores = output.write(
            "scores", score(model, session_features.filter(~is_train))
        )
        output.report(**evaluate(scores).first().asDict())
    return scores


def features(sessions: DataFrame) -> DataFrame:
    """Build ``FEATURES`` from each session's latest version, with its id, date and label."""
    first_pages = F.slice("page_views.page_type", 1, PAGES_SEEN).alias("first_pages")
    converted = is_converted().eqNullSafe(True).alias("converted")
    latest_sessions = get_latest_sessions(
        sessions, "start_time", *_VISITOR, first_pages, converted
    )
    return latest_sessions.select(
        "session_id",
        col("start_time").cast("date").alias("session_date"),
        "converted",
        *_VISITOR,
        floor(hour("start_time") / 6).cast("string").alias("time_of_day"),
        *(
            array_join(F.slice("first_pages", 1, num_pages), ">", "?").alias(name)
            for num_pages, name in enumerate(_OPENINGS, 1)
        ),
    )


def train(session_features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features, so unseen values need no vocabulary.

    Identical examples are aggregated into weighted rows, so fitting cost does not grow with
    traffic. One featureless example per class is added, so fitting succeeds if a class is missing.
    """
    label = col("converted").cast("long").alias("label")
    weighted_examples = session_features.groupBy(label, *FEATURES).agg(
        count("*").alias("weight")
    )
    prior = session_features.sparkSession.range(2, numPartitions=1).toDF("label")
    examples = union_by_name([weighted_examples, prior.withColumn("weight", lit(1))])
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(weightCol="weight", regParam=0.003, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(materialize(examples, "visit-examples"))


def score(model: PipelineModel, session_features: DataFrame) -> DataFrame:
    """Return each session's label and predicted conversion probability."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(session_features).select(
        "session_id", "converted", probability
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted probability and actual conversion rate.

    Probabilities are binned to four decimal places, which leaves at most 10,001 rows to sort.
    """
    bins = scores.groupBy(F.round("probability", 4).alias("bin")).agg(
        count_if("converted").alias("buyers"),
        count_if(~col("converted")).alias("others"),
        F.sum("probability").alias("expected"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("bin")) - col("others") / 2
    n_pos = F.sum("buyers").cast("double")
    n_neg = F.sum("others").cast("double")
    return bins.withColumn("outranked", negatives_below).agg(
        try_divide(F.sum(col("buyers") * col("outranked")), n_pos * n_neg).alias(
            "roc_auc"
        ),
        try_divide(F.sum("expected"), n_pos + n_neg).alias("mean_probability"),
        try_divide(n_pos, n_pos + n_neg).alias("share_converted"),
    )
