"""Test reports and their jobs on a small dataset with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    after,
    assert_same_rows,
    get_executed_plan,
    make_df,
    line,
    money,
    order,
    rows,
    session,
    write_files,
    write_tables,
)
from tillroll import schemas
from tillroll.functions.numbers import rounded_ratio
from tillroll.jobs import (
    batch_analytics,
    bought_together,
    business_review,
    chart_datasets,
    dataset_export,
    sales_report,
    session_load,
    session_lookup,
)
from tillroll.operators import catalog, customers, session_rows
from tillroll.queries import cleaning, sales, traffic
from tillroll.queries import customers as customer_queries
from tillroll.shop import ParquetShop
from tillroll.sources.outputs import read_metrics, read_output


def visit(seq, user_id, start_time, duration_seconds, device_type, status, page_count):
    return session(
        f"s{seq}",
        user_id,
        start_time,
        ["home"] * page_count,
        load_seq=seq,
        duration_seconds=duration_seconds,
        device_profile={"type": device_type},
        conversion_status=status,
    )


# Two categories share a name, best seller p9 is missing from the catalog, u4 has no orders, and the
# last two sessions have the same user_id and start_time.
EXAMPLE_TABLES = {
    "shop_categories": [("c0", "Acme"), ("c1", "Acme"), ("c2", "Zenith")],
    "shop_products": [
        ("p1", "Pen", "c0", money(10), 5, True),
        ("p2", "Pad", "c0", money(20), 10, True),
        ("p3", "Desk", "c1", money(300), 4, True),
        ("p4", "Fax", "c2", None, 0, False),
    ],
    "shop_users": [
        (f"u{n}", None, datetime(2024, month, 5))
        for n, month in enumerate([10, 10, 11, 12], 1)
    ],
    "shop_transactions": [
        order(
            "t1",
            "u1",
            60,
            items=[line("p1", 4), line("p2", 1, 20)],
            payment_method="card",
        ),
        order(
            "t2", "u1", 40, items=[line("p1", 3), line("p2", 1, 20)], discount=money(10)
        ),
        order(
            "t3",
            "u2",
            1000,
            timestamp=after(days=26),
            items=[line("p1"), line("p2", 2, 20), line("p3", 4, 300)],
            discount=money(250),
            payment_method="card",
        ),
        order("t4", "u3", 45, timestamp=after(days=36), items=[line("p9", 9, 5)]),
    ],
    "shop_sessions": [
        visit(1, "u1", after(days=0), 600, "mobile", "converted", 5),
        visit(2, "u1", after(days=1), 30, "desktop", "browsed", 1),
        visit(3, "u2", after(days=26), 900, "mobile", "converted", 6),
        visit(4, "u3", after(days=27), 120, "tablet", "browsed", 4),
        visit(5, "u3", after(days=27), 270, "tablet", "abandoned", 4),
    ],
}

EXPECTED_REPORTS = [
    (
        sales.revenue_by_payment_method,
        "*",
        [("card", 2, 1060, 530), (None, 2, 85, 42.5)],
    ),
    (sales.monthly_revenue, "*", [(2025, 1, 2, 100, 50), (2025, 2, 2, 1045, 522.5)]),
    (
        sales.monthly_revenue_trend,
        "label growth_pct",
        [("01/25", None), ("02/25", 945)],
    ),
    (sales.category_performance, "*", [("c1", 1, 4, 1200), ("c0", 3, 12, 160)]),
    (
        sales.revenue_by_category,
        "category_name rank total_revenue number_of_transactions",
        [("Acme", 1, 1200, 1), ("Acme", 2, 160, 6), ("TOTAL", None, 1360, None)],
    ),
    (sales.top_categories_by_name, "*", [(1, "Acme", "Acme", 1360, 7)]),
    (sales.top_selling_products, "rank label", [(1, "Pen"), (2, "Pad"), (3, "Desk")]),
    (
        sales.business_dashboard,
        "*",
        [(1145, 4, 286.25, 260, 4, 3, 4, 3, 4, 2, 50, 450)],
    ),
    (
        customer_queries.frequency_segments,
        "segment customer_count total_revenue",
        [
            ("One-time Buyers (1)", 2, 1045),
            ("Occasional (2-5)", 1, 100),
            ("TOTAL", 3, 1145),
        ],
    ),
    (
        customer_queries.customer_lifetime_value,
        "user_id clv_score customer_segment",
        [("u2", 1000, "Platinum"), ("u1", 100, "Silver"), ("u3", 45, "Bronze")],
    ),
    (customer_queries.clv_segment_summary, "total_revenue", [(1000,), (100,), (45,)]),
    (customer_queries.spend_percentiles, "*", [(3, 45, 100, 1000, 1000)]),
    (
        customer_queries.percentile_segments,
        "segment threshold revenue_pct",
        [("Platinum", 1000, 87.3), ("Silver", 100, 8.7), ("Bronze", None, 3.9)],
    ),
    (
        customer_queries.cohort_spending,
        "cohort_month users_in_cohort total_transactions avg_order_value",
        [("2024-10", 2, 3, 366.67), ("2024-11", 1, 1, 45), ("2024-12", 1, 0, None)],
    ),
    (
        traffic.device_conversion,
        "*",
        [
            ("mobile", 2, 2, 100, 750),
            ("desktop", 1, 0, 0, 30),
            ("tablet", 2, 0, 0, 195),
        ],
    ),
    (
        traffic.device_share,
        "*",
        [("mobile", 2, 50), ("desktop", 1, 25), ("tablet", 1, 25)],
    ),
    (
        traffic.funnel_drop_off,
        "per_100k drop_pct overall_pct",
        [(100000, None, None), (75000, 25, None), (75000, 0, None), (50000, 33.3, 50)],
    ),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return ParquetShop(
        spark, write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)
    )


@pytest.fixture(scope="module")
def shop_without_sessions(spark, tmp_path_factory):
    tables = {**EXAMPLE_TABLES, "shop_sessions": None}
    return ParquetShop(
        spark, write_tables(tmp_path_factory.mktemp("example"), **tables)
    )


def make_customers(spark, order_counts_and_spends):
    schema = "user_id string, order_count long, priced_orders long, total_spent decimal(28,2)"
    records = [(f"u{n}", n, n, money(spend)) for n, spend in order_counts_and_spends]
    return make_df(spark, schema, records)


@pytest.mark.parametrize(
    "query, columns, expected",
    EXPECTED_REPORTS,
    ids=[case[0].__name__ for case in EXPECTED_REPORTS],
)
def test_reports_return_expected_rows_in_order(spark, shop, query, columns, expected):
    assert rows(query(spark, shop.folder), columns) == expected


def test_frequency_segment_boundaries(spark):
    customers_df = make_customers(
        spark, [(n, 1) for n in (1, 2, 5, 6, 15, 16, 999, 1000)]
    )
    segments = customers.frequency_segments(customers_df)
    assert [count for (count,) in rows(segments, "customer_count")] == [
        1,
        2,
        2,
        2,
        1,
        8,
    ]


def test_clv_score_at_threshold_gets_higher_tier(spark):
    spends = ["99.99", "100", "499.99", "500", "999.99", "1000"]
    clv_df = customers.with_lifetime_value(
        make_customers(spark, [(3, spend) for spend in spends])
    )
    tiers = [
        tier for (tier,) in rows(clv_df.orderBy("total_spent"), "customer_segment")
    ]
    assert tiers == ["Bronze", "Silver", "Silver", "Gold", "Gold", "Platinum"]


@pytest.mark.parametrize("orders, figure", [(1, "avg_order_value"), (3, "clv_score")])
def test_lifetime_value_skips_division_when_counts_cancel(spark, orders, figure):
    spend = spark.range(5).select(col("id").cast("decimal(28,2)").alias("total_spent"))
    totals = spend.withColumns(
        {"order_count": lit(orders), "priced_orders": lit(orders)}
    )
    assert " div " not in get_executed_plan(
        customers.with_lifetime_value(totals).select(figure)
    )


def test_lifetime_value_matches_rounded_ratio_for_edge_cases(spark):
    spends = [
        None,
        0,
        "0.01",
        "0.05",
        "-0.05",
        "-7.10",
        "999.99",
        "9999999999999999.99",
    ]
    counts = [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
        (3, 3),
        (None, 1),
        (1, None),
    ]
    schema = "total_spent decimal(28,2), order_count long, priced_orders long"
    totals = make_df(
        spark, schema, [(money(spend), *pair) for spend in spends for pair in counts]
    )
    total_spent = col("total_spent")
    priced_orders = col("priced_orders")
    expected_df = totals.withColumns(
        {
            "avg_order_value": rounded_ratio(total_spent, priced_orders, 2),
            "clv_score": rounded_ratio(
                total_spent * col("order_count"), priced_orders, 2
            ),
        }
    )
    actual_df = customers.with_lifetime_value(totals).drop("customer_segment")
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(rows(actual_df), rows(expected_df))


def test_percentiles_are_not_interpolated(scattered):
    customers_df = make_customers(scattered, [(n, n) for n in range(1, 11)])
    assert rows(customers.spend_percentiles(customers_df)) == [(10, 3, 6, 8, 10)]


def test_list_price_is_resolved_as_of_purchase_time(spark):
    def make_history(length):
        return [
            {"price": money(day), "date": after(days=day)} for day in range(length)
        ][::-1]

    lengths = [0, 1, 2, 3, 7, 8, 9, 33]
    days = range(-1, 35)
    products = [
        {"product_id": str(n), "price_history": make_history(n)} for n in lengths
    ]
    orders = [
        order(str(n), products=map(str, lengths), timestamp=after(days=n)) for n in days
    ]
    prices_df = catalog.price_at_purchase(
        make_df(spark, schemas.TRANSACTIONS.schema, orders),
        make_df(spark, schemas.PRODUCTS.schema, products),
    )
    assert_same_rows(
        rows(prices_df, "transaction_id product_id list_price"),
        [
            (
                str(day),
                str(length),
                min(day, length - 1) if day >= 0 and length else None,
            )
            for day in days
            for length in lengths
        ],
    )


def test_bought_together_writes_baskets_and_basket_count(spark, shop, tmp_path):
    pairs = bought_together.run(shop.transactions, str(tmp_path))
    assert sorted(rows(pairs, "co_occurrence_count")) == [(1,), (1,), (3,)]
    baskets = read_output(spark, str(tmp_path), "baskets")
    assert dict(rows(baskets, "transaction_id products"))["t3"] == ["p1", "p2", "p3"]
    assert read_metrics(spark, str(tmp_path)) == {"multi_product_baskets": 3}


def test_adhoc_sql_can_query_every_view_with_parameters(spark, shop):
    sql = """
        SELECT (SELECT base_price FROM products WHERE product_id = :unpriced),
               (SELECT max(co_occurrence_count) FROM product_pairs),
               (SELECT sum(item.quantity) FROM transaction_items),
               (SELECT min(cohort_month) FROM users_cohort),
               (SELECT count(*) FROM users), (SELECT count(*) FROM transactions),
               (SELECT count(*) FROM sessions)"""
    result_df = cleaning.adhoc_sql_over_views(
        spark, shop.folder, sql, {"unpriced": "p4"}
    )
    assert tuple(result_df.first()) == (110, 3, 25, "2024-10", 4, 4, 5)


def test_batch_job_writes_reports_and_row_counts(spark, shop, tmp_path):
    exported = dataset_export.export(shop, str(tmp_path / "json"))
    output = str(tmp_path / "out")
    batch_analytics.run(spark, exported.folder, output, product_id="p1")
    assert rows(read_output(spark, output, "recommendations")) == [
        ("p2", 1, 3),
        ("p3", 2, 1),
    ]
    assert read_output(spark, output, "product_pairs").count() == 3
    assert read_metrics(spark, output) == {
        "categories_read": 3,
        "products_read": 4,
        "users_read": 4,
        "transactions_read": 4,
        "sessions_read": 5,
        "null_user_ids": 0,
    }
    assert spark.sql("SELECT sum(size(page_views)) FROM sessions").first()[0] == 20


def test_batch_job_requires_all_inputs_except_sessions(spark, tmp_path):
    files = {f"{name}.json": "[]" for name in ("categories", "products")}
    files["transactions.json"] = '[{"transaction_id": "t1", "total": 5}]'
    folder = write_files(tmp_path / "json", files)
    output = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="users"):
        batch_analytics.run(spark, folder, str(output))
    assert not output.exists()

    write_files(folder, {"users.json": '[{"user_id": null}]'})
    summary_df = batch_analytics.run(spark, folder, str(output))
    reports = [report for (report,) in rows(summary_df, "report")]
    assert sorted(reports) == ["cohort", "customer", "month", "payment"]
    assert read_metrics(spark, str(output))["null_user_ids"] == 1


def test_product_missing_from_catalog_counts_toward_best_seller_limit(
    spark, shop, tmp_path
):
    sales_report.run(shop, str(tmp_path), best_sellers=2)
    best_sellers = read_output(spark, str(tmp_path), "best_sellers")
    assert rows(best_sellers, "product_name category_id number_of_orders") == [
        ("Pen", "c0", 3)
    ]
    expected_counts = {"best_sellers_rows": 1, "categories_rows": 3, "segments_rows": 3}
    assert read_metrics(spark, str(tmp_path)) == expected_counts


def test_review_reports_zero_engagement_without_sessions(
    spark, shop_without_sessions, tmp_path
):
    summary_df = business_review.run(shop_without_sessions, str(tmp_path))
    assert set(rows(summary_df, "section")) == {
        ("customer",),
        ("tier",),
        ("dashboard",),
    }
    kpis = read_output(spark, str(tmp_path), "dashboard").first()
    assert kpis == (1145, 4, money("286.25"), 260, 4, 3, 4, 3, 0, 0, 0, 0)
    assert sales.business_dashboard(spark, shop_without_sessions.folder).first() == kpis


def test_session_charts_are_empty_without_sessions(
    spark, shop, shop_without_sessions, tmp_path
):
    output = str(tmp_path / "not" / "yet" / "there")
    for source, expected_counts in [
        (shop, [4, 4, 2]),
        (shop_without_sessions, [0, 0, 2]),
    ]:
        chart_datasets.run(source, output)
        charts = [
            read_output(spark, output, name)
            for name in ("funnel", "channels", "months")
        ]
        assert [chart.count() for chart in charts] == expected_counts


def test_session_lookups_match_exact_user_and_push_down_filters(spark, tmp_path):
    user_ids = ["user_1", "user_10", "user_1_2"]
    sessions = make_df(
        spark, schemas.SESSIONS.schema, [session(f"of {uid}", uid) for uid in user_ids]
    )
    store_path = str(tmp_path / "store")
    output = str(tmp_path / "out")
    store_df = session_load.create_store(sessions, store_path)

    session_lookup.run(spark, store_path, output, user_id="user_1", row_key="nobody")
    assert rows(read_output(spark, output, "history"), "session_id") == [("of user_1",)]
    assert read_output(spark, output, "detail").isEmpty()

    assert "StringStartsWith(row_key" in get_executed_plan(
        session_rows.get_user_rows(store_df, "user_1")
    )
    assert "EqualTo(row_key,nobody)" in get_executed_plan(
        session_rows.session_details(store_df, "nobody")
    )
    extracted_ids = store_df.select(
        session_rows.extract_user_id(col("row_key")).alias("owner")
    )
    assert sorted(rows(extracted_ids)) == [(uid,) for uid in user_ids]
