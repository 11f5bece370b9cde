"""Test model quality against baselines on held-out data, data leakage, and edge-case inputs."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.awkward_shop import EdgeCaseShop
from tests.support import make_df, line, order, rows, session, run_sql, write_tables
from tillroll.models import (
    clusters,
    conversion,
    demand,
    next_page,
    recommendations,
    spend,
)
from tillroll.queries import models
from tillroll.queries.common import WITH_CURRENT_ROWS
from tillroll.shop import ParquetShop
from tillroll.sources.outputs import read_metrics, read_output

CUTOFF_DATE = models.DEFAULT_CUTOFF_DATE
CUTOFF_TIME = datetime(CUTOFF_DATE.year, CUTOFF_DATE.month, CUTOFF_DATE.day)


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return ParquetShop(spark, str(data_dir / "sf0.1"))


def purchases(folder, comparison_op):
    sql = f"""{WITH_CURRENT_ROWS}
        SELECT user_id, list(DISTINCT product_id) FROM lines
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" {comparison_op} '{CUTOFF_DATE}'
        GROUP BY user_id"""
    return {user: set(products) for user, products in run_sql(folder, sql).fetchall()}


def validate_recommendations(recs_df, train_purchases):
    """Validate each user's ranked recommendations and return the product sets by user."""
    candidates = set().union(*train_purchases.values())
    recs_by_user = defaultdict(list)
    for user, rank, product, score in sorted(rows(recs_df)):
        recs_by_user[user].append((rank, product, score))
    for user, purchased in train_purchases.items():
        ranks, products, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert list(ranks) == list(
            range(1, min(10, len(candidates) - len(purchased)) + 1)
        )
        assert len(set(products) & candidates - purchased) == len(products)
        assert list(scores) == sorted(scores, reverse=True)
    assert recs_by_user.keys() == train_purchases.keys()
    return {
        user: {product for _, product, _ in entries}
        for user, entries in recs_by_user.items()
    }


def test_conversion_meets_auc_and_calibration_thresholds(spark, shop, tmp_path):
    scored = conversion.run(shop.sessions, str(tmp_path), CUTOFF_DATE).toPandas()
    positives = scored.converted.sum()
    negatives = (~scored.converted).sum()
    rank_sum = scored.probability.rank()[scored.converted].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc >= 0.72
    assert scored.probability.mean() == pytest.approx(scored.converted.mean(), abs=0.04)
    assert read_metrics(spark, str(tmp_path))["roc_auc"] == pytest.approx(auc, abs=1e-3)


def test_conversion_does_not_leak_labels_or_later_pages_of_scored_sessions(
    spark, tmp_path
):
    sessions = EdgeCaseShop(4).tables()["shop_sessions"]
    masked_sessions = [dict(record) for record in sessions]
    for record in masked_sessions:
        if record["start_time"] >= CUTOFF_TIME:
            record["conversion_status"] = None
            record["page_views"] = record["page_views"] and record["page_views"][:3]
    full_scores, masked_scores = (
        dict(
            rows(models.conversion_propensity(spark, folder), "session_id probability")
        )
        for folder in (
            write_tables(tmp_path / "seeing", shop_sessions=sessions),
            write_tables(tmp_path / "blind", shop_sessions=masked_sessions),
        )
    )
    assert full_scores and all(
        0 <= probability <= 1 for probability in full_scores.values()
    )
    assert masked_scores == pytest.approx(full_scores, abs=1e-9)


def test_recommendations_beat_popularity_baseline(spark, shop, tmp_path):
    train_purchases = purchases(shop.folder, "<")
    test_purchases = purchases(shop.folder, ">=")
    model_recs = validate_recommendations(
        recommendations.run(shop.transactions, str(tmp_path), CUTOFF_DATE),
        train_purchases,
    )

    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_recs = {
        user: set(
            [
                product
                for product in popular[: len(purchased) + 10]
                if product not in purchased
            ][:10]
        )
        for user, purchased in train_purchases.items()
    }
    hits, baseline_hits = (
        sum(
            bool(products & test_purchases.get(user, set()))
            for user, products in recs.items()
        )
        for recs in (model_recs, baseline_recs)
    )
    assert hits > 1.5 * baseline_hits
    assert read_metrics(spark, str(tmp_path)) == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }


def test_recommendations_are_limited_to_available_candidates(spark, tmp_path):
    folder = write_tables(tmp_path, **EdgeCaseShop(4).tables())
    recs = validate_recommendations(
        models.personal_recommendations(spark, folder), purchases(folder, "<")
    )
    assert min(map(len, recs.values())) < 10


def test_large_basket_contributes_to_rules_without_pair_explosion(spark):
    orders = [("wholesale", [f"p{n}" for n in range(20_001)]), ("small", ["p1", "p2"])]
    rules_df = recommendations.rules(
        make_df(spark, "group string, members array<string>", orders)
    )
    confidence = pytest.approx((1 + 1 / 20_000) / (2 + recommendations.SMOOTHING))
    assert sorted((a, b, float(value)) for a, b, value in rows(rules_df)) == [
        ("p1", "p2", confidence),
        ("p2", "p1", confidence),
    ]


def test_clusters_have_low_inertia_and_are_numbered_by_spend(spark, shop, tmp_path):
    assignments = clusters.run(shop.transactions, str(tmp_path)).toPandas()
    log_rfm = np.log1p(
        assignments[list(clusters.RFM_FEATURES)].astype(float).clip(lower=0).to_numpy()
    )
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    labels = assignments.cluster.to_numpy() - 1
    centroids = np.array([points[labels == cluster].mean(0) for cluster in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)

    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (points**2).sum()
    )
    assert (
        assignments.total_spent.astype(float)
        .groupby(labels)
        .mean()
        .is_monotonic_increasing
    )
    sizes = dict(rows(read_output(spark, str(tmp_path), "clusters"), "cluster size"))
    assert sizes == Counter(assignments.cluster)


def test_customers_with_identical_features_share_one_cluster(spark, tmp_path):
    orders = [order(f"t{n}", f"u{n}", -5) for n in range(3)]
    orders += [
        orders[0],
        order("anonymous", None),
        order("undated", "u9", timestamp=None),
    ]
    assignments = models.customer_clusters(
        spark, write_tables(tmp_path, shop_transactions=orders)
    )
    assert sorted(rows(assignments)) == [(f"u{n}", 0, 1, -5.0, 1) for n in range(3)]


def test_spend_model_beats_constant_baseline(spark, shop, tmp_path):
    predictions = spend.run(shop.transactions, str(tmp_path), CUTOFF_DATE).toPandas()
    log_actual = np.log1p(predictions.actual_spend.astype(float).clip(lower=0))
    rmsle = np.sqrt(((np.log1p(predictions.predicted_spend) - log_actual) ** 2).mean())
    assert rmsle <= 0.95 * log_actual.std(ddof=0)
    expected = {"error": rmsle, "baseline_error": log_actual.std(ddof=0)}
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(expected)


def test_predicted_spend_ignores_orders_on_or_after_cutoff(spark, tmp_path):
    orders = EdgeCaseShop(4).tables()["shop_transactions"]
    orders += [
        order(f"edge {n}", "user_1", 7, timestamp=datetime(2025, 2, n))
        for n in (12, 13)
    ]
    train_orders = [
        txn for txn in orders if (txn["timestamp"] or CUTOFF_TIME) < CUTOFF_TIME
    ]
    folder = write_tables(tmp_path / "all", shop_transactions=orders)
    full_df = models.future_spend_model(spark, folder)
    train_only_df = models.future_spend_model(
        spark, write_tables(tmp_path, shop_transactions=train_orders)
    )
    columns = "user_id predicted_spend"
    assert dict(rows(train_only_df, columns)) == dict(rows(full_df, columns))

    totals_sql = f"""{WITH_CURRENT_ROWS}
        SELECT user_id, coalesce(sum(total) FILTER ("timestamp" < '{CUTOFF_DATE}'), 0)::DOUBLE,
               coalesce(sum(total) FILTER ("timestamp" >= '{CUTOFF_DATE}'), 0)::DOUBLE
        FROM transactions WHERE user_id IS NOT NULL AND "timestamp" < '2025-02-13'
        GROUP BY user_id HAVING min("timestamp") < '{CUTOFF_DATE}'"""
    expected = run_sql(folder, totals_sql).fetchall()
    assert sorted(rows(full_df, "user_id past_spend actual_spend")) == sorted(expected)


def test_next_page_accuracy_meets_first_order_markov_baseline(spark, shop, tmp_path):
    predictions = next_page.run(shop.sessions, str(tmp_path), CUTOFF_DATE).toPandas()
    baseline_sql = f"""{WITH_CURRENT_ROWS}, moves AS (
            SELECT start_time < '{CUTOFF_DATE}' AS learned, unnest(path[:-2]) AS a, unnest(path[2:]) AS b
            FROM (SELECT *, [p.page_type FOR p IN page_views IF p.page_type IS NOT NULL] AS path
                  FROM sessions))
        SELECT count(*), avg((b = usual)::INT)
        FROM moves JOIN (SELECT a, mode(b) AS usual FROM moves WHERE learned GROUP BY a) USING (a)
        WHERE NOT learned"""
    [(transition_count, baseline_accuracy)] = run_sql(
        shop.folder, baseline_sql
    ).fetchall()
    accuracy = (predictions.predicted_page == predictions.actual_page).mean()
    assert len(predictions) == transition_count and accuracy >= baseline_accuracy - 0.01
    expected = {"accuracy": accuracy, "baseline_accuracy": baseline_accuracy}
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(expected)


def test_next_page_backs_off_to_shorter_contexts(spark, tmp_path):
    paths = [["a", "hub", "x"]] * next_page.MIN_SUPPORT + [["b", "hub", "y"]] * 300
    sessions = [
        session(f"s{n}", pages=path, load_seq=n) for n, path in enumerate(paths)
    ]
    holdout = session(
        "later", start_time=CUTOFF_TIME, pages=["a", None, "hub", "new", "hub", "x"]
    )
    folder = write_tables(
        tmp_path, shop_sessions=[*sessions, {**holdout, "load_seq": -1}]
    )
    assert sorted(rows(models.next_page_model(spark, folder))) == [
        ("later", 2, "hub", "hub", 1.0),
        ("later", 3, "new", "x", 1.0),
        ("later", 4, "hub", "hub", 1 / 3),
        ("later", 5, "x", "y", 0.6),
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.conversion_propensity,
        models.personal_recommendations,
        models.customer_clusters,
        models.future_spend_model,
        models.next_page_model,
    ],
)
def test_empty_input_returns_no_predictions(spark, tmp_path, query):
    assert rows(query(spark, write_tables(tmp_path))) == []


def test_demand_forecast_beats_both_baselines_without_leakage(spark, shop, tmp_path):
    def run_forecast(transactions, output_name):
        forecast = demand.run(
            transactions, shop.products, str(tmp_path / output_name), CUTOFF_DATE
        )
        return sorted(rows(forecast, "category_id day predicted_units"))

    predictions = run_forecast(shop.transactions, "all")
    metrics = read_metrics(spark, str(tmp_path / "all"))
    assert metrics["error"] < min(
        0.95 * metrics["last_week_error"], metrics["mean_day_error"]
    )
    assert set(Counter(category for category, *_ in predictions).values()) == {20}
    assert (
        run_forecast(
            shop.transactions.where(f"transaction_date < '{CUTOFF_DATE}'"), "earlier"
        )
        == predictions
    )


def test_demand_forecast_captures_weekly_seasonality_and_ignores_outliers(
    spark, tmp_path
):
    def units_sold(days_before):
        return 500 if days_before == 10 else 6 if days_before % 7 == 0 else 2

    orders = [
        order(
            f"t{n}",
            timestamp=CUTOFF_TIME - timedelta(days=n),
            items=[line("p1", units_sold(n))],
        )
        for n in range(1, 36)
    ]
    catalog = [{"product_id": "p1", "category_id": "c1", "load_seq": 1}]
    folder = write_tables(
        tmp_path / "shop", shop_transactions=orders, shop_products=catalog
    )
    forecast = models.demand_forecast(spark, folder).orderBy("day")
    assert rows(forecast, "actual_units predicted_units") == [
        (0, 2 if n % 7 else 6) for n in range(20)
    ]
    assert rows(models.demand_forecast(spark, write_tables(tmp_path / "empty"))) == []
