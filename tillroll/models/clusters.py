"""K-means customer segmentation on recency, frequency and spend (RFM), instead of fixed tiers."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, datediff, lit

from tillroll.functions.numbers import log_scale
from tillroll.operators.customers import customer_totals
from tillroll.plans.ranking import add_row_numbers
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "order_count", "total_spent")
_LOG_FEATURES = [f"log_{name}" for name in RFM_FEATURES]


def run(
    transactions: DataFrame, output_folder: str, k: int = 4, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM features and ``cluster``; publish cluster sizes and centroids.

    Clusters are numbered from 1 by ascending mean spend.
    """
    customers = materialize(compute_rfm_features(transactions), "customer-measures")
    assignments = _assign_clusters(customers, k, seed)
    centroid = array([avg(col("point")[i]) for i in range(len(RFM_FEATURES))])
    clusters = assignments.groupBy("prediction").agg(
        count("*").alias("size"),
        centroid.alias("centre"),
        *(avg(col(name).cast("double")).alias(f"mean_{name}") for name in RFM_FEATURES),
    )
    with publish(transactions.sparkSession, output_folder) as output:
        clusters = add_row_numbers(
            clusters, ["mean_total_spent", "centre"], rank="cluster"
        )
        # Only one row per cluster, so it is safe to broadcast.
        labels = broadcast(
            output.write("clusters", clusters).select("prediction", "cluster")
        )
        members = assignments.join(labels, "prediction").select(
            "user_id", *RFM_FEATURES, "cluster"
        )
        return output.write("customers", members)


def compute_rfm_features(transactions: DataFrame) -> DataFrame:
    """Compute ``RFM_FEATURES`` per non-null user, with recency as of the latest order overall."""
    orders = transactions.dropna(subset=["user_id", "timestamp"])
    max_timestamp = orders.agg(F.max("timestamp")).scalar()
    recency = datediff(max_timestamp.cast("date"), col("last_purchase").cast("date"))
    return (
        customer_totals(orders)
        .withColumn("recency_days", recency)
        .select("user_id", *RFM_FEATURES)
    )


def train(features: DataFrame, k: int, seed: int) -> PipelineModel:
    """Fit k-means on the log-transformed features, standardized to mean 0 and variance 1."""
    stages = [
        VectorAssembler(inputCols=_LOG_FEATURES, outputCol="logged"),
        StandardScaler(inputCol="logged", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, maxIter=40, tol=0.01),
    ]
    return Pipeline(stages=stages).fit(features)


def _assign_clusters(customers: DataFrame, k: int, seed: int) -> DataFrame:
    """Add each customer's scaled features (``point``) and nearest cluster (``prediction``)."""
    features = customers.withColumns(
        {
            log_name: log_scale(col(name))
            for log_name, name in zip(_LOG_FEATURES, RFM_FEATURES)
        }
    )
    if features.isEmpty():
        return features.withColumns(
            {"point": array(_LOG_FEATURES), "prediction": lit(0)}
        )
    return (
        train(features, k, seed)
        .transform(features)
        .withColumn("point", vector_to_array("features"))
    )
