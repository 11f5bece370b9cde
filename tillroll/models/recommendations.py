"""Recommend products a customer has not yet bought, using association rules and popularity.

A product's score for a customer is its share of all purchases, plus the confidence of every rule
that leads to it from a product they bought. Only products matched by a rule and the most popular
products can rank at the top, so only those candidates are scored.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    size,
    struct,
    zeroifnull,
)

from tillroll.plans.lookup import join_dimension
from tillroll.plans.ordered import RunningTotal, scan_in_order
from tillroll.plans.pairs import NEVER, symmetrize_pairs, generate_candidate_pairs
from tillroll.plans.ranking import order_by_measure_desc, top_per_key
from tillroll.plans.sizes import get_shuffle_partitions
from tillroll.plans.totals import cross_join_all, union_by_name
from tillroll.sources.outputs import publish
from tillroll.sources.scratch import materialize

# Rules below this confidence are noise. A product's confidences sum to less than 1.
MIN_CONFIDENCE = 0.01

# Pseudocount added to each product's order count, so one co-occurrence cannot make a strong rule.
SMOOTHING = 5

_RANKS_PER_ROW = 10_000


def run(
    transactions: DataFrame, output_folder: str, cutoff: date, limit: int = 10
) -> DataFrame:
    """Publish and return ``limit`` recommendations per user with a purchase before ``cutoff``.

    Reports how many users later bought a recommendation, for the model and a popularity baseline.
    """
    orders = transactions.dropna(subset=["user_id", "transaction_date"]).select(
        col("transaction_id").alias("group"),
        "user_id",
        array_distinct(array_compact("items.product_id")).alias("members"),
        (col("transaction_date") < cutoff).alias("is_earlier"),
    )
    orders = materialize(orders, "orders")
    train_orders = orders.filter("is_earlier")
    test_orders = orders.filter(~col("is_earlier"))
    purchased = materialize(purchases(train_orders), "purchases")

    with publish(transactions.sparkSession, output_folder) as output:
        model = output.write_all(
            popularity=popularity(purchased), rules=rules(train_orders)
        )
        baseline = materialize(
            popular_offers(purchased, model["popularity"], limit), "popular-offers"
        )
        recommendations = recommend(
            purchased, model["rules"], model["popularity"], baseline, limit
        )
        recommendations = output.write("recommendations", recommendations)
        metrics = cross_join_all(
            hits(recommendations, purchases(test_orders)).toDF("hits"),
            hits(baseline, purchases(test_orders)).toDF("baseline_hits"),
        )
        output.report(**metrics.first().asDict())
    return recommendations


def purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``product_id``) pairs in the orders."""
    return orders.select("user_id", explode("members").alias("product_id")).distinct()


def popularity(purchased: DataFrame) -> DataFrame:
    """Compute each product's ``share`` of purchases and 1-based rank by buyer count (``place``)."""
    buyer_counts = purchased.groupBy("product_id").agg(
        (-count("*")).alias("minus_buyers"), lit(1).alias("one")
    )
    ranked = scan_in_order(
        buyer_counts,
        ["one"],
        ["minus_buyers", "product_id"],
        {"place": RunningTotal("one")},
    )
    share = -col("minus_buyers") / purchased.agg(count("*")).scalar()
    return ranked.select("product_id", "place", share.alias("share"))


def rules(orders: DataFrame) -> DataFrame:
    """Compute the ``confidence`` that another product ordered with ``bought`` is ``product_id``.

    An order with over 100 other products gives each a weight below ``MIN_CONFIDENCE``, so such
    orders alone can never produce a rule. They are only probed for candidate pairs, which loses
    no rules.
    """
    group_with_size = struct("group", (size("members") - 1).alias("others")).alias(
        "group"
    )
    baskets = orders.filter(size("members") > 1).select(group_with_size, "members")
    pair_weights = (
        generate_candidate_pairs(baskets, NEVER, tile=round(1 / MIN_CONFIDENCE) + 1)
        .groupBy("a", "b")
        .agg(F.sum((1 / col("group.others")).cast("decimal(13,12)")).alias("together"))
    )
    support = (
        baskets.select(explode("members").alias("bought")).groupBy("bought").count()
    )
    pairs = join_dimension(
        symmetrize_pairs(pair_weights, "bought", "product_id"), support, ["bought"]
    )
    confidence = (col("together") / (col("count") + SMOOTHING)).cast("decimal(13,12)")
    candidate_rules = pairs.select(
        "bought", "product_id", confidence.alias("confidence")
    )
    return candidate_rules.filter(col("confidence") >= MIN_CONFIDENCE)


def popular_offers(
    purchased: DataFrame, product_ranks: DataFrame, limit: int
) -> DataFrame:
    """Return the most popular products that each user has not yet purchased.

    For a user with n purchased products, only the top n + ``limit`` ranks need to be checked.
    """
    max_ranks = purchased.groupBy("user_id").agg((count("*") + limit).alias("last"))
    # Each row explodes into many, so the partition count must not be derived from input size.
    max_ranks = max_ranks.repartition(
        get_shuffle_partitions(purchased.sparkSession), "user_id"
    )
    chunk_starts = sequence(lit(1).cast("long"), "last", lit(_RANKS_PER_ROW))
    chunk_ranks = sequence("first", least(col("first") + _RANKS_PER_ROW - 1, "last"))
    user_ranks = max_ranks.withColumn("first", explode(chunk_starts)).select(
        "user_id", explode(chunk_ranks).alias("place")
    )
    candidates = join_dimension(user_ranks, product_ranks, ["place"]).join(
        purchased, ["user_id", "product_id"], "anti"
    )
    return top_per_key(candidates, ["user_id"], ["place"], limit).select(
        "user_id", "product_id"
    )


def recommend(
    purchased: DataFrame,
    strong_rules: DataFrame,
    product_ranks: DataFrame,
    fallback: DataFrame,
    limit: int,
) -> DataFrame:
    """Return each user's top unpurchased products, with ``rank`` and ``score``."""
    rule_matches = join_dimension(
        purchased.withColumnRenamed("product_id", "bought"), strong_rules, ["bought"]
    )
    candidates = (
        union_by_name(
            [rule_matches, fallback, purchased.withColumn("is_owned", lit(True))]
        )
        .groupBy("user_id", "product_id")
        .agg(F.sum("confidence").alias("evidence"), F.max("is_owned").alias("is_owned"))
        .filter(col("is_owned").isNull())
    )
    scored = join_dimension(candidates, product_ranks, ["product_id"]).withColumn(
        "score", zeroifnull("evidence").cast("double") + col("share")
    )
    top_k = top_per_key(
        scored, ["user_id"], order_by_measure_desc("score", "product_id"), limit
    )
    return top_k.select("user_id", "rank", "product_id", "score")


def hits(recommendations: DataFrame, test_purchases: DataFrame) -> DataFrame:
    """Return one row with the number of users who bought a product recommended to them."""
    matched = recommendations.join(test_purchases, ["user_id", "product_id"], "semi")
    return matched.agg(count_distinct("user_id"))
