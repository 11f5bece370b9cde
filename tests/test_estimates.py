"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.awkward_shop import EdgeCaseShop
from tests.support import after, make_df, rows, session, run_sql, write_tables
from tillroll.jobs import visitor_counts
from tillroll.operators import estimates
from tillroll.operators.cleaning import normalize_sessions
from tillroll.queries import customers, traffic
from tillroll.queries.common import WITH_CURRENT_ROWS
from tillroll.schemas import SESSIONS
from tillroll.shop import ParquetShop


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "supplied":
        return str(data_dir / "sf0.1")
    tables = EdgeCaseShop(3).tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp("shop"), **tables)


def run_exact_query(folder, statement):
    return run_sql(folder, f"{WITH_CURRENT_ROWS} {statement}").fetchall()


def test_approx_percentiles_are_observed_values_within_rank_error(spark, folder):
    spends = sorted(
        spend
        for (spend,) in run_exact_query(folder, "SELECT spent::DOUBLE FROM customers")
    )
    estimated = rows(customers.approx_spend_percentiles(spark, folder))
    assert [row[:2] for row in estimated] == [
        (p, len(spends)) for p in (25, 50, 75, 90) if spends
    ]
    for percentile, n, spend in estimated:
        ranks = range(bisect_left(spends, spend), bisect_right(spends, spend))
        assert min(abs(rank - n * percentile // 100) for rank in ranks) <= 0.001 * n + 2


def test_visitor_estimates_are_within_five_percent(spark, folder):
    exact_counts = run_exact_query(
        folder,
        """SELECT grain, period, referrer, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
                        unnest([strftime(start_time, '%Y-%m-%d'), strftime(start_time, '%Y-%m'),
                                'all']) AS period
                 FROM sessions)
           GROUP BY 1, 2, 3""",
    )
    estimated = {
        row[:4]: row[4] for row in rows(traffic.approx_unique_visitors(spark, folder))
    }
    assert estimated == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact_counts
    }


def test_incremental_visitor_counts_merge_with_stored_days(spark, tmp_path):
    def make_sessions(day, *user_ids):
        records = [
            session(f"{day} {user_id}", user_id, after(days=day))
            for user_id in user_ids
        ]
        return normalize_sessions(make_df(spark, SESSIONS.schema, records))

    for sessions_df in (
        make_sessions(0, "a", "b"),
        make_sessions(1, "b"),
        make_sessions(1, "b", "c"),
    ):
        estimates_df = visitor_counts.run(sessions_df, str(tmp_path))
    assert sorted(rows(estimates_df, "period sessions visitors")) == [
        ("2025-01", 4, 3),
        ("2025-01-10", 2, 2),
        ("2025-01-11", 2, 2),
        ("all", 4, 3),
    ]


def test_approx_top_products_include_heavy_hitters_and_exclude_rare_products(
    spark, folder
):
    exact_views = dict(
        run_exact_query(
            folder,
            """SELECT product_id, count(*)
               FROM (SELECT unnest(page_views, recursive := true) FROM sessions)
               WHERE page_type = 'product_detail' AND product_id IS NOT NULL GROUP BY 1""",
        )
    )
    total = sum(exact_views.values())
    sessions_df = ParquetShop(spark, folder).sessions
    # The coarser threshold makes the sketch far smaller than the catalog.
    for inverse_support in (1000, 20):
        actual = rows(
            estimates.approx_top_viewed_products(sessions_df, inverse_support)
        )
        heavy_hitters = {
            product
            for product, views in exact_views.items()
            if views * inverse_support >= total
        }
        assert heavy_hitters <= {product for product, _, _ in actual}
        for product, estimate, total_views in actual:
            assert total_views == total
            assert (
                abs(estimate - exact_views[product])
                <= total / inverse_support / 2
                <= exact_views[product]
            )


def test_sampled_funnel_is_within_tolerance_and_exact_for_full_sample(spark, folder):
    stages = run_sql(
        folder, f"{traffic.CONVERSION_FUNNEL_SQL} ORDER BY stage_no"
    ).fetchall()
    counts = [sessions for _, _, sessions, _ in stages]
    total_sessions = counts[0]
    tolerance = 2.5 if total_sessions > 10_000 else 1e-9
    percents = [
        (
            pytest.approx(100 * n / total_sessions, abs=tolerance)
            if total_sessions
            else None
        )
        for n in counts
    ]
    sampled = rows(traffic.sampled_funnel(spark, folder), "sample_size percent")
    assert sampled == [(min(total_sessions, 10_000), percent) for percent in percents]


def test_sample_depends_on_seed_not_row_order(spark, data_dir):
    sessions_df = ParquetShop(spark, str(data_dir / "sf0.01")).session_rows
    baseline = rows(estimates.sampled_funnel(sessions_df, size=500, seed=1))
    assert (
        rows(estimates.sampled_funnel(sessions_df.repartition(7), size=500, seed=1))
        == baseline
    )
    assert rows(estimates.sampled_funnel(sessions_df, size=500, seed=2)) != baseline
