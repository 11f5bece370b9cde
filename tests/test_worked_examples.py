"""Report tests on small datasets with hand-calculated expected results."""

import logging
from datetime import date, datetime

import pytest

from tests.support import (
    NOON,
    after,
    assert_same_rows,
    line,
    money,
    order,
    rows,
    session,
    write_tables,
)
from tillroll import queries

ONE_MICROSECOND = {"microseconds": 1}


@pytest.fixture
def shop(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query assertion helper."""

    def setup_tables(**tables):
        data_dir = write_tables(tmp_path, **tables)

        def assert_query(query_name, expected, columns="*"):
            assert_same_rows(
                rows(queries.run_named_query(spark, data_dir, query_name), columns),
                expected,
            )

        return assert_query

    return setup_tables


def cart(**quantities):
    return {
        product_id: {"quantity": qty, "price": money(4)}
        for product_id, qty in quantities.items()
    }


def user(user_id, load_seq, registration_date=None, **geo_data):
    return {
        "user_id": user_id,
        "registration_date": registration_date,
        "geo_data": geo_data or None,
        "load_seq": load_seq,
    }


def product(product_id, load_seq, **fields):
    return {"product_id": product_id, "load_seq": load_seq, **fields}


def test_revenue_attribution_at_seven_day_window_boundaries(shop):
    assert_query = shop(
        shop_sessions=[
            session("tied", referrer="email", load_seq=1),
            session("tied and later", referrer="social", load_seq=2),
            session("moved", "u2", referrer="stale", load_seq=3),
            session("moved", "u3", referrer="direct", load_seq=4),
        ],
        shop_transactions=[
            *[order("same moment", total=1)] * 2,
            order("a week later", total=2, timestamp=after(days=7)),
            order("too late", total=4, timestamp=after(days=7, **ONE_MICROSECOND)),
            order("too early", total=8, timestamp=after(microseconds=-1)),
            order("another's visit", total=16, session_id="moved"),
            order("unknown visit", total=32, session_id="gone"),
            order("replaced visit", "u2", total=64),
            order("no time", total=None, timestamp=None),
        ],
    )
    assert_query(
        "revenue_attribution",
        [
            ("last_visit", "social", 3, 35.0),
            ("linked", "direct", 1, 16.0),
            ("none", None, 4, 76.0),
        ],
    )


def test_cart_recovery_at_seven_day_window_boundaries(shop):
    items = cart(early=1, edge=2, late=1, tie=1, removed=0)
    assert_query = shop(
        shop_sessions=[
            session(
                "s1",
                end_time=after(hours=1),
                conversion_status="abandoned",
                cart_contents=items,
            ),
            session(
                "no end",
                conversion_status="abandoned",
                cart_contents=cart(early=3),
                load_seq=2,
            ),
            session(
                "paid", conversion_status="abandoned", cart_contents=items, load_seq=3
            ),
            session(
                "paid", conversion_status="converted", cart_contents=items, load_seq=4
            ),
        ],
        shop_transactions=[
            order("t1", products=["early"], timestamp=after(hours=1)),
            order("t2", products=["edge"], timestamp=after(days=7, hours=1)),
            order(
                "t3",
                products=["late"],
                timestamp=after(days=7, hours=1, **ONE_MICROSECOND),
            ),
            order("t5", products=["tie"], timestamp=after(days=1)),
            order("t4", products=["tie"], timestamp=after(days=1)),
            order("t0", "u2", products=["late", "tie"], timestamp=after(hours=2)),
        ],
    )
    assert_query(
        "abandoned_cart_recovery",
        [
            ("s1", "early", "u1", 4.0, None, None),
            ("s1", "edge", "u1", 8.0, "t2", after(days=7, hours=1)),
            ("s1", "late", "u1", 4.0, None, None),
            ("s1", "tie", "u1", 4.0, "t4", after(days=1)),
            ("no end", "early", "u1", 12.0, "t1", after(hours=1)),
        ],
    )


def test_integrity_audit_flags_each_rule_violation_once(shop):
    def make_order(order_id, **overrides):
        return (
            order(order_id, products=["p1"], subtotal=money(10), discount=money(0))
            | overrides
        )

    invalid_orders = [
        make_order("missing_field", discount=None),
        make_order("no_lines", items=[]),
        make_order("incomplete_line", items=[line("p1") | {"subtotal": None}]),
        make_order(
            "line_amount", items=[line("p1", 1, 4) | {"subtotal": money(5)}] * 2
        ),
        make_order("subtotal", items=[line("p1", 2)]),
        make_order("total", total=money("9.99")),
        make_order("unknown_user", user_id="U1"),
        make_order("unknown_session", session_id="s2"),
        make_order("unknown_product", items=[line("p1 ")]),
    ]
    assert_query = shop(
        shop_transactions=[
            make_order("sound", session_id="s1"),
            *invalid_orders,
            *invalid_orders,
        ],
        shop_users=[user("u1", 1)],
        shop_products=[product("p1", 1)],
        shop_sessions=[session("s1")],
    )
    assert_query(
        "order_integrity_audit",
        [(row["transaction_id"],) * 2 for row in invalid_orders],
    )


def test_session_order_reconciliation_reports_each_finding_type(shop):
    findings = ["ok", "no_order", "several_orders", "other_user", "lines_differ"]
    sessions = [
        session(
            name,
            conversion_status="converted",
            cart_contents=cart(p1=2, p2=0),
            load_seq=n,
        )
        for n, name in enumerate(findings)
    ]
    assert_query = shop(
        shop_sessions=[
            *sessions,
            session("not_converted", load_seq=8),
            session("idle", load_seq=9),
        ],
        shop_transactions=[
            *[order("t1", products=["p1", "p1"], session_id="ok")] * 2,
            order("t2", session_id="several_orders"),
            order("t3", session_id="several_orders", total=5),
            order("t4", None, products=["p1", "p1"], session_id="other_user"),
            order("t5", products=["p1", "p2"], session_id="lines_differ"),
            order("t6", session_id="not_converted", total=None),
            order("t7", session_id="unknown_session"),
            order("t8"),
        ],
    )
    metrics = dict.fromkeys([*findings, "unknown_session"], (1, 10.0))
    metrics |= {
        "no_order": (0, 0.0),
        "several_orders": (2, 15.0),
        "not_converted": (1, 0.0),
    }
    assert_query(
        "session_order_reconciliation",
        [(name, name, *values) for name, values in metrics.items()],
    )


def test_cleaning_keeps_latest_record_without_merging_fields(shop, caplog):
    caplog.set_level(logging.INFO, "tillroll")
    year_end = datetime(2024, 12, 31, 23, 59, 59)
    assert_query = shop(
        shop_users=[
            user("u1", 2, year_end),
            user("u1", 1, NOON, city="Old"),
            user(None, 3, city="A"),
            user(None, 4, city="B"),
        ],
        shop_transactions=[
            *[order("t1", timestamp=year_end)] * 2,
            order("t2", timestamp=None, items=None),
        ],
        shop_sessions=[
            session("s1", "u2", year_end, load_seq=2),
            session("s1", device_profile={"type": "old"}, load_seq=1),
            session(
                "s2", "u2", year_end, device_profile={"type": " Mobile"}, load_seq=3
            ),
        ],
    )
    assert_query(
        "clean_users",
        [("u1", year_end.date(), None), (None, None, "B")],
        "user_id registration_date city",
    )
    assert "users without an id: 1" in caplog.text
    assert_query(
        "clean_transactions",
        [("t1", 0, date(2024, 12, 31), 12, 2024), ("t2", None, None, None, None)],
        "transaction_id line_count transaction_date transaction_month transaction_year",
    )
    assert_query(
        "clean_sessions",
        [("s1", "u2", year_end.date(), None), ("s2", "u2", year_end.date(), " Mobile")],
        "session_id user_id session_date device_type",
    )


def test_line_numbers_are_preserved_when_unmatched_lines_are_dropped(shop):
    assert_query = shop(
        shop_categories=[{"category_id": "c1", "name": "Toys"}],
        shop_products=[
            product("p1", 1, category_id="c9"),
            product("p1", 2, category_id="c1"),
            product("p2", 3, category_id="c9"),
        ],
        shop_transactions=[order("t1", products=["gone", "p1", None, "p2", "p1"])] * 2,
    )
    assert_query(
        "items_with_products", [(2, "c1"), (4, "c9"), (5, "c1")], "line_no category_id"
    )
    assert_query(
        "order_lines_enriched", [(2, "Toys"), (5, "Toys")], "line_no category_name"
    )


def test_manifest_counts_carts_in_array_and_object_formats(shop):
    array_json = '{"cart_contents": [["p",{"quantity":9}], ["p",{"quantity":2}]], "page_views": [{}]}'
    object_json = '{"cart_contents": {"p":{"quantity":"3"},"q":{}}, "start_time": "2025-01-10T12:00:00"}'
    assert_query = shop(
        export_records=[
            ("sessions_2.json", 1, array_json),
            ("sessions_2.json", 2, object_json),
            ("sessions_10.json", 1, None),
            ("sessions_3.json.tmp", 1, object_json),
        ]
    )
    assert_query(
        "read_session_chunks",
        [
            ("sessions_10.json", 1, 1, 1, 0, 0, 0, None, None),
            ("sessions_2.json", 2, 2, 0, 1, 3, 5, NOON, NOON),
        ],
    )


def test_customer_reports(shop):
    december = datetime(2024, 12, 31)
    march = datetime(2025, 3, 1)
    assert_query = shop(
        shop_users=[
            user("u1", 1, december, country="US", state="WA", city="Kent"),
            user("u2", 2, december, country="AU", state="WA"),
            user("u3", 3, march, country="US", state="WA", city="Kent"),
        ],
        shop_products=[
            product("p1", 1, category_id="c2"),
            product("p2", 2, category_id="c1"),
        ],
        shop_transactions=[
            *[order("t1", total="10.01", products=["p1", "p2"])] * 2,
            order("t2", total=10, timestamp=march),
            order("t3", "u3", total=None),
            order("t4", "stranger", total=50),
        ],
        shop_sessions=[
            session(
                "s1", device_profile={"type": "tablet"}, conversion_status="converted"
            ),
            session(
                "s2", start_time=march, device_profile={"type": "mobile"}, load_seq=2
            ),
        ],
    )
    assert_query(
        "top_customers",
        [("stranger", 1, 50.0, 50.0), ("u1", 2, 20.01, 10.01), ("u3", 1, None, None)],
    )
    assert_query(
        "users_with_transactions",
        [("u1", 2, NOON), ("u2", 0, None), ("u3", 1, NOON)],
        "user_id order_count first_purchase",
    )
    assert_query(
        "cohort_retention",
        [
            ("2024-12", 1, 2, 1, 0.5, 10.01, 10.01),
            ("2024-12", 3, 2, 1, 0.5, 10.0, 20.01),
            ("2025-03", -2, 1, 1, 1.0, 0.0, 0.0),
        ],
    )
    us_metrics = (2, 2, 3, 20.01)
    au_metrics = (1, 0, 0, 0.0)
    assert_query(
        "regional_revenue_rollup",
        [
            ("city", "US", "WA", "Kent", *us_metrics),
            ("state", "US", "WA", None, *us_metrics),
            ("country", "US", None, None, *us_metrics),
            ("city", "AU", "WA", None, *au_metrics),
            ("state", "AU", "WA", None, *au_metrics),
            ("country", "AU", None, None, *au_metrics),
            ("all", None, None, None, 3, 2, 3, 20.01),
        ],
    )
    assert_query(
        "customer_profiles",
        [
            ("u1", "WA", 2, 20.01, march, 2, 1, march, "mobile", "c1"),
            ("u2", "WA", 0, 0.0, None, 0, 0, None, None, None),
            ("u3", "WA", 1, 0.0, NOON, 0, 0, None, None, None),
        ],
    )


def test_conversion_reports_deduplicate_by_user_and_start_time(shop):
    later = after(milliseconds=500)
    assert_query = shop(
        shop_sessions=[
            session("replaced", conversion_status="converted", load_seq=1),
            session(
                "s1", pages=["home", "search"], conversion_status="browsed", load_seq=2
            ),
            session(
                "s2",
                start_time=later,
                conversion_status="converted",
                referrer="",
                load_seq=3,
            ),
            session(
                "s3", "u2", conversion_status="abandoned", referrer="email", load_seq=4
            ),
        ]
    )
    assert_query("sample_user_ids", [("u1", 2), ("u2", 1)])
    assert_query(
        "converted_sessions",
        [("u1_2025-01-10T12:00:00.500000", "s2")],
        "row_key session_id",
    )
    assert_query(
        "conversion_funnel",
        [(1, 3, 100.0), (2, 1, 33.3), (3, 2, 66.7), (4, 1, 33.3)],
        "stage_no sessions percent",
    )
    assert_query(
        "conversion_breakdown",
        [
            ("device", "", 1, 3, 1, 33.33),
            ("referrer", "", 1, 2, 1, 50.0),
            ("referrer", "email", 2, 1, 0, 0.0),
            ("status", "converted", 1, 1, 1, 100.0),
            ("status", "abandoned", 2, 1, 0, 0.0),
            ("status", "browsed", 3, 1, 0, 0.0),
        ],
    )
    assert_query(
        "channel_performance",
        [
            ("device", "unknown", 33.3),
            ("referrer", "", 100.0),
            ("referrer", "email", 0.0),
            ("referrer", "unknown", 0.0),
        ],
        "dimension value conversion_rate",
    )


def test_page_reports_respect_page_view_order(shop):
    def make_view(page_type, seconds, product_id=None):
        return {
            "page_type": page_type,
            "view_duration": seconds,
            "product_id": product_id,
        }

    detail = "product_detail"
    page_views = [
        make_view("cart", 1),
        make_view(detail, 5, "p1"),
        make_view(None, 9),
        make_view(detail, 7, "p1"),
        make_view("cart", 2),
    ]
    assert_query = shop(
        shop_sessions=[
            session("s1", pages=["gone"], load_seq=1),
            session(
                "s1",
                page_views=page_views,
                cart_contents=cart(p2=1),
                conversion_status="converted",
                load_seq=2,
            ),
            session(
                "s2",
                page_views=[make_view("cart", 6, "p1")],
                cart_contents=cart(p1=1, p3=0),
                load_seq=3,
            ),
        ]
    )
    assert_query(
        "page_transitions",
        [
            ("start", "cart", 2, 1.0),
            ("cart", detail, 1, 1.0),
            (detail, detail, 1, 0.5),
            (detail, "cart", 1, 0.5),
        ],
    )
    assert_query(
        "entry_and_exit_pages",
        [("cart", 3, 2, 2, 1, 2 / 3, 3.0), (detail, 2, 0, 0, 0, 0.0, 6.0)],
    )
    assert_query(
        "ordered_page_funnel",
        [(1, 1, 0.5), (2, 1, 1.0), (3, 0, 0.0), (4, 0, None)],
        "step_no sessions step_rate",
    )
    assert_query(
        "product_funnel",
        [("p1", 2, 12, 1, 1, 0, 1.0, 0.0), ("p2", 0, 0, 0, 1, 1, None, 1.0)],
    )


def test_catalog_and_stock_reports(shop, spark, tmp_path):
    history = [(7, NOON), (8, NOON), (5, after(days=-9)), (None, after(days=1))]
    history = [
        {"price": money(price), "date": valid_from} for price, valid_from in history
    ]
    requested_items = [
        {"product_id": product_id, "quantity": quantity}
        for product_id, quantity in [("p1", 4), ("p1", 3), ("p1", 1), ("p3", 1)]
    ]
    assert_query = shop(
        shop_categories=[{"category_id": "c1", "name": "Toys"}],
        shop_products=[
            product(
                "p1",
                1,
                is_active=True,
                current_stock=5,
                base_price=money(7),
                price_history=history,
            ),
            product("p0", 2, is_active=True, current_stock=2, category_id="c1"),
            product("p3", 3, is_active=True, current_stock=9),
            product("p3", 4, is_active=False, current_stock=9),
            product("p4", 5, is_active=True, current_stock=-1),
        ],
        shop_transactions=[
            order("t1", products=["p1", "p4"]),
            order("t2", products=["p1", "p1"], timestamp=after(days=-27)),
            order("t3", products=["p1", "p0"], timestamp=after(days=-28)),
        ],
        order_requests=[("r1", "u1", NOON, requested_items, None, None)] * 2,
    )
    unpriced_rows = [
        (product_id, None, None, None, 0, False) for product_id in ("p0", "p3", "p4")
    ]
    assert_query(
        "current_prices", [("p1", 8.0, NOON, after(days=-9), 3, True), *unpriced_rows]
    )
    assert_query(
        "available_products", [("p0", "Toys"), ("p1", None)], "product_id category_name"
    )
    assert_query(
        "remaining_stock",
        [
            ("p0", 2, 0, 0, 2),
            ("p1", 5, 5, 3, 0),
            ("p3", 9, 0, 0, 9),
            ("p4", -1, 0, 0, -1),
            (None, 15, 5, 3, 10),
        ],
    )
    stock_cover_df = queries.run_named_query(spark, str(tmp_path), "stock_cover")
    assert rows(stock_cover_df, "product_id recent_units days_of_cover") == [
        ("p4", 1, 0.0),
        ("p1", 3, 46.7),
        ("p0", 0, None),
    ]


def test_discount_rates_use_half_even_rounding(shop):
    def make_order(order_id, discount, total, subtotal=200, **fields):
        return order(
            order_id,
            total=total,
            subtotal=money(subtotal),
            discount=money(discount),
            **fields,
        )

    assert_query = shop(
        shop_transactions=[
            *[make_order("t1", 5, 195, items=[line("p1", 2), line("p2", 3)])] * 2,
            make_order("t2", 3, None, items=None),
            make_order("t3", 7, 193),
            make_order("t4", 1, 0, subtotal=0),
        ]
    )
    assert_query(
        "discount_performance",
        [
            (2, 2, 1.0, 2.5, 400.0, 8.0, 195.0, 195.0),
            (4, 1, 0.0, 0.0, 200.0, 7.0, 193.0, 193.0),
            (None, 1, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0),
        ],
    )


def test_repeat_purchase_curve_right_censors_recent_buyers(shop):
    order_days = {
        "same day": [0, 0, 9],
        "recent": [8],
        "returns": [1, 4, 6],
        "never": [2],
        None: [20],
    }
    assert_query = shop(
        shop_transactions=[
            order(f"{user_id} {n}", user_id, timestamp=after(days=day))
            for user_id, days in order_days.items()
            for n, day in enumerate(days)
        ]
    )
    assert_query(
        "repeat_purchase_curve",
        [
            (0, 4, 1, 0, 0.25),
            (1, 3, 0, 1, 0.25),
            (3, 2, 1, 0, 0.625),
            (7, 1, 0, 1, 0.625),
        ],
    )


def test_adjacent_sessions_are_not_counted_as_concurrent(shop):
    intervals = [(0, 30), (30, 60), (45, 210), (195, 200), (600, 660), (700, 700)]
    assert_query = shop(
        shop_sessions=[
            session(
                f"s{n}",
                start_time=after(minutes=start),
                end_time=after(minutes=end),
                load_seq=n,
            )
            for n, (start, end) in enumerate(intervals)
        ]
    )
    assert_query(
        "concurrent_sessions",
        [
            (NOON, 3, 2, after(minutes=45), 1.25),
            (after(hours=1), 1, 1, after(hours=1), 1.0),
            (after(hours=2), 1, 1, after(hours=2), 1.0),
            (after(hours=3), 2, 2, after(minutes=195), 35 / 60),
            (after(hours=10), 1, 1, after(hours=10), 1.0),
        ],
    )


def test_data_profile_covers_nested_structs_arrays_and_maps(spark, tmp_path):
    sessions = [
        session(
            "s1", geo_data={"city": " Kent"}, viewed_products=["p1", None, "", "p1\t"]
        ),
        session("s1", pages=["home", "Home"], cart_contents={"p1": None, **cart(p2=1)}),
    ]
    profile_rows = rows(
        queries.run_named_query(
            spark, write_tables(tmp_path, shop_sessions=sessions), "data_profile_job"
        )
    )
    metrics = {
        f"{entity} {field}": tuple(counts) for entity, field, *counts in profile_rows
    }
    expected = {
        "sessions session_id": (2, 0, 0, 0, 1),
        "sessions load_seq": (2, 0, 0, 0, 1),
        "sessions geo_data.city": (2, 1, 0, 1, 1),
        "sessions viewed_products": (4, 1, 1, 1, 3),
        "sessions page_views.page_type": (2, 0, 0, 0, 2),
        "sessions cart_contents.product_id": (2, 0, 0, 0, 2),
        "sessions cart_contents.price": (2, 1, 0, 0, 1),
        "transactions items.quantity": (0, 0, 0, 0, 0),
    }
    assert (
        len(metrics) == len(profile_rows) == 5 + 10 + 7 + 13 + 24
        and expected.items() <= metrics.items()
    )
