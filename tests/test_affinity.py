"""Tests for the product affinity graph against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from tests.support import assert_same_rows, make_df, order, rows, session, write_tables
from tillroll.models import recommendations
from tillroll.operators import affinity
from tillroll.plans import pairs
from tillroll.queries import baskets
from tillroll.schemas import SESSIONS, TRANSACTIONS

EDGE_CASE_ORDERS = [
    order("repeats", products=["p1", "p1", "p2", None]),
    order("alone", products=["lonely", "lonely"]),
    order("nothing"),
    order("no list", items=None),
    order("null line", items=[None]),
]


def random_orders(seed, num_orders, num_products, basket_sizes):
    rng = random.Random(seed)
    ids = [f"p{n}" for n in range(num_products)]
    weights = [num_products / 2, *[1] * (num_products - 1)]
    return [
        order(f"t{n}", products=rng.choices(ids, weights, k=rng.choice(basket_sizes)))
        for n in range(num_orders)
    ] + EDGE_CASE_ORDERS


def product_sets(orders):
    return [
        sorted(
            {item["product_id"] for item in transaction["items"] or [] if item} - {None}
        )
        for transaction in orders
    ]


def weights(orders):
    return Counter(
        pair for basket in product_sets(orders) for pair in permutations(basket, 2)
    )


def test_connected_components_span_long_chains(scattered, tmp_path):
    chain = random.Random(5).sample([f"c{n:03d}" for n in range(150)], 150)
    chain_orders = [
        order(f"{a}-{copy}", products=[a, b])
        for a, b in zip(chain, chain[1:])
        for copy in (1, 2)
    ]
    orders = chain_orders + random_orders(1, 150, 60, [1, 2, 3])
    data_dir = write_tables(tmp_path, shop_transactions=orders + orders[-40:])

    components = {}
    for (a, b), weight in weights(orders).items():
        if weight >= 2:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (product, min(members), len(members)) for product, members in components.items()
    ]
    assert ("c149", "c000", 150) in expected
    assert_same_rows(rows(baskets.copurchase_components(scattered, data_dir)), expected)


@pytest.mark.parametrize("session_kind", ["spark", "scattered"])
def test_centrality_matches_twenty_pagerank_iterations(request, tmp_path, session_kind):
    spark = request.getfixturevalue(session_kind)
    orders = random_orders(2, 120, 30, [1, 2, 3, 9])
    data_dir = write_tables(tmp_path, shop_transactions=orders + orders[:30])

    edges = weights(orders)
    degree = Counter(a for a, _ in edges)
    weighted_degree = Counter()
    for (a, _), weight in edges.items():
        weighted_degree[a] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(20):
        prev_scores, scores = scores, dict.fromkeys(
            weighted_degree, 0.15 / len(weighted_degree)
        )
        for (a, b), weight in edges.items():
            scores[b] += 0.85 * prev_scores[a] * weight / weighted_degree[a]

    expected = [
        (node, degree[node], weighted_degree[node], score)
        for node, score in scores.items()
    ]
    assert_same_rows(rows(baskets.product_centrality(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "query", [baskets.copurchase_components, baskets.product_centrality]
)
def test_graph_is_empty_without_copurchases(spark, tmp_path, query):
    assert (
        rows(
            query(spark, write_tables(tmp_path, shop_transactions=EDGE_CASE_ORDERS[1:]))
        )
        == []
    )


def test_frequent_itemsets_are_complete_when_large_orders_are_tiled(spark):
    orders = random_orders(3, 40, 14, [2, 3, 4, 16])
    counts = Counter(
        itemset
        for basket in product_sets(orders)
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    expected = [
        (",".join(ids), len(ids), count) for ids, count in counts.items() if count >= 3
    ]
    actual = affinity.frequent_product_sets(
        make_df(spark, TRANSACTIONS.schema, orders), tile=4
    )
    assert {size for _, size, _ in expected} == {2, 3, 4}
    assert_same_rows(rows(actual), expected)


def test_similar_products_match_brute_force_jaccard_with_oversized_sessions(spark):
    rng = random.Random(4)
    products = [None, *(f"p{n}" for n in range(40))]
    lengths = rng.choices([0, 2, 3, 4, 30], [1, 4, 4, 4, 2], k=60)
    viewed = [rng.choices(products, k=length) for length in lengths] + [None]
    sessions = [session(f"s{n}", viewed_products=ids) for n, ids in enumerate(viewed)]

    viewers = defaultdict(set)
    for n, ids in enumerate(viewed):
        for product in set(ids or []) - {None}:
            viewers[product].add(n)
    expected = []
    for a, b in combinations(sorted(p for p in viewers if len(viewers[p]) >= 5), 2):
        intersection_size = len(viewers[a] & viewers[b])
        union_size = len(viewers[a] | viewers[b])
        if Fraction(intersection_size, union_size) >= Fraction(1, 5):
            expected.append((a, b, intersection_size, intersection_size / union_size))

    actual = affinity.similar_products_by_viewers(
        make_df(spark, SESSIONS.schema, sessions), tile=4
    )
    assert any(similarity == 0.2 for *_, similarity in expected)
    assert_same_rows(rows(actual), expected)


@pytest.fixture
def pairs_formed(monkeypatch):
    """Record the number of candidate pair rows generated by each search."""
    counts = []
    generate_pairs = pairs._pairs_not_set_aside

    def generate_and_count_pairs(*args):
        pairs_df, entries = generate_pairs(*args)
        counts.append(pairs_df.count())
        return pairs_df, entries

    monkeypatch.setattr(pairs, "_pairs_not_set_aside", generate_and_count_pairs)
    return counts


def test_crawler_sessions_generate_no_pairs_but_count_towards_similarity(
    spark, pairs_formed
):
    products = [f"p{n:03d}" for n in range(40)]
    product_pairs = list(zip(products[::2], products[1::2]))
    viewed = [products] * 50 + product_pairs * 210
    sessions = [session(f"s{n}", viewed_products=ids) for n, ids in enumerate(viewed)]
    actual = affinity.similar_products_by_viewers(
        make_df(spark, SESSIONS.schema, sessions), tile=8
    )
    assert sorted(rows(actual)) == [(*pair, 260, 1.0) for pair in product_pairs]
    assert pairs_formed == [len(product_pairs) * 210]


def test_wholesale_orders_generate_no_pairs_but_count_towards_rule_confidence(
    spark, pairs_formed
):
    wholesale = [f"p{n}" for n in range(1501)]
    orders = make_df(
        spark,
        "group long, members array<string>",
        enumerate([wholesale] * 50 + [["p1", "p2"]] * 5),
    )
    actual = {
        (a, b): float(confidence)
        for a, b, confidence in rows(recommendations.rules(orders))
    }
    confidence = pytest.approx((5 + 50 / 1500) / (55 + recommendations.SMOOTHING))
    assert actual == {("p1", "p2"): confidence, ("p2", "p1"): confidence}
    assert pairs_formed == [5]
