"""Product affinity: co-purchase components, centrality, frequent itemsets and similarity.

Each order or session is treated as a set of products, so duplicates within it are ignored.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    least,
    lit,
    size,
    struct,
    transform,
)

from tillroll.plans.graphs import connected_components, page_rank
from tillroll.plans.lookup import join_dimension
from tillroll.plans.pairs import (
    TILE,
    count_candidate_pairs,
    generate_member_pairs,
    generate_candidate_pairs,
)
from tillroll.plans.totals import union_by_name
from tillroll.sources.scratch import materialize


def copurchase_components(transactions: DataFrame, min_orders: int = 2) -> DataFrame:
    """Find connected components of products bought together in at least ``min_orders`` orders.

    Each component's ``family_id`` is its lowest product id.
    """
    baskets = materialize(_build_basket_sets(transactions), "baskets")
    edges = count_candidate_pairs(
        baskets, min_orders, qualifies=lambda count: count >= min_orders
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count("*").alias("family_size"))
    return join_dimension(components, sizes, ["component"]).select(
        col("node").alias("product_id"),
        col("component").alias("family_id"),
        "family_size",
    )


def product_centrality(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank, weighting edges by the number of shared orders."""
    pairs = generate_member_pairs(_build_basket_sets(transactions))
    edges = pairs.groupBy("a", "b").agg(F.count("*").alias("weight"))
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "product_id")


def frequent_product_sets(
    transactions: DataFrame, min_baskets: int = 3, max_size: int = 4, tile: int = TILE
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` products present in at least ``min_baskets`` orders.

    Uses Apriori candidate generation: within an order, two frequent itemsets that differ only in
    their last product form a candidate one product larger, so only frequent itemsets are extended.
    """
    if max_size < 2:
        raise ValueError("a set has at least two products")
    singletons = transform(array_compact("members"), lambda product: array(product))
    groups = _build_basket_sets(transactions).withColumn("members", singletons)
    merged_itemset = array_append("a", element_at("b", -1))
    levels = []
    for _ in range(2, max_size + 1):
        pairs = generate_candidate_pairs(
            materialize(groups, "set-groups"), min_baskets, tile
        )
        counts = pairs.groupBy("a", "b").count().filter(col("count") >= min_baskets)
        frequent_itemsets = materialize(counts, "frequent-sets")
        levels.append(frequent_itemsets)
        # Group each order's itemsets by prefix; group size is bounded by the order's line count.
        groups = (
            join_dimension(pairs, frequent_itemsets, ["a", "b"], "semi")
            .groupBy("group", "a")
            .agg(collect_list(merged_itemset).alias("members"))
            .filter(size("members") > 1)
            .select(struct("group", "a").alias("group"), "members")
        )
    return union_by_name(levels).select(
        array_join(merged_itemset, ",").alias("products"),
        size(merged_itemset).alias("set_size"),
        col("count").alias("baskets"),
    )


def similar_products_by_viewers(
    sessions: DataFrame,
    min_audience: int = 5,
    min_similarity: float = 0.2,
    tile: int = TILE,
) -> DataFrame:
    """Find all product pairs with similar audiences (the sessions that viewed each product).

    ``similarity`` is the Jaccard index of the two audiences. The result is exact. Products below
    ``min_audience`` are filtered out before pairing, and pairs whose audience sizes differ too
    much to reach ``min_similarity`` are pruned before counting.
    """
    threshold = lit(Decimal(str(min_similarity)))
    views = _build_product_sets(sessions, "session_id", "viewed_products")
    views = materialize(views.select("group", explode("members").alias("id")), "views")
    audiences = views.groupBy("id").agg(F.count("id").alias("audience"))
    views = join_dimension(
        views, audiences.filter(col("audience") >= min_audience), ["id"]
    )
    groups = views.groupBy("group").agg(
        collect_list(struct("id", "audience")).alias("members")
    )
    a, b = col("a"), col("b")

    def meets_threshold(count: Column) -> Column:
        overlap = least(count, a.audience, b.audience)
        return overlap >= (a.audience + b.audience - overlap) * threshold

    min_overlap = ceil(col("member.audience") * threshold)
    pairs = count_candidate_pairs(
        materialize(groups, "viewed"), min_overlap, tile, meets_threshold
    )
    return pairs.select(
        a.id.alias("product_a"),
        b.id.alias("product_b"),
        col("count").alias("shared_sessions"),
        (col("count") / (a.audience + b.audience - col("count"))).alias("similarity"),
    )


def _build_product_sets(df: DataFrame, key_col: str, products_col: str) -> DataFrame:
    sets = df.select(
        col(key_col).alias("group"), array_distinct(products_col).alias("members")
    )
    return sets.filter(size("members") > 0)


def _build_basket_sets(transactions: DataFrame) -> DataFrame:
    return _build_product_sets(
        transactions, "transaction_id", "items.product_id"
    ).filter(size("members") > 1)
