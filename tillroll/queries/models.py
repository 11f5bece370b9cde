"""Queries that train models on data before a cutoff date and score data from that date on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    clusters,
    conversion,
    demand,
    next_page,
    recommendations,
    spend,
)
from tillroll.queries.common import result
from tillroll.shop import open_shop
from tillroll.sources.scratch import create_scratch_dir

# Default first day of the holdout period, which is excluded from training.
DEFAULT_CUTOFF_DATE = date(2025, 1, 24)


def conversion_propensity(
    spark: SparkSession, folder: str, cut: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Predict each holdout session's conversion probability from its early-session features."""
    sessions_df = open_shop(spark, folder).session_versions
    return conversion.run(sessions_df, create_scratch_dir(spark, "model"), cut)


def personal_recommendations(
    spark: SparkSession, folder: str, cut: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Recommend ten new products to each customer."""
    transactions_df = open_shop(spark, folder).transactions
    return recommendations.run(transactions_df, create_scratch_dir(spark, "model"), cut)


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return result(
        clusters.run(
            open_shop(spark, folder).transactions, create_scratch_dir(spark, "model")
        )
    )


def future_spend_model(
    spark: SparkSession, folder: str, cut: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Return predicted and actual spend per customer for the 20 days from the cutoff."""
    transactions_df = open_shop(spark, folder).transactions
    return result(spend.run(transactions_df, create_scratch_dir(spark, "model"), cut))


def next_page_model(
    spark: SparkSession, folder: str, cut: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Return the predicted and actual page type at each step of the holdout sessions."""
    sessions_df = open_shop(spark, folder).session_versions
    return next_page.run(sessions_df, create_scratch_dir(spark, "model"), cut)


def demand_forecast(
    spark: SparkSession, folder: str, cut: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Return predicted and actual daily units per category for the 20 days from the cutoff."""
    shop = open_shop(spark, folder)
    return demand.run(
        shop.transactions, shop.products, create_scratch_dir(spark, "model"), cut
    )
