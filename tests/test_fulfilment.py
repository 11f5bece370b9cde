import random

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    NOON,
    after,
    assert_same_rows,
    event,
    make_df,
    money,
    rows,
    write_tables,
)
from tillroll import schemas
from tillroll.jobs import feed_tables, order_fulfilment
from tillroll.operators import stock, visits
from tillroll.shop import Feeds, ParquetShop
from tillroll.sources.outputs import read_metrics, read_output


def product(product_id, current_stock, is_active=True):
    return {
        "product_id": product_id,
        "current_stock": current_stock,
        "is_active": is_active,
    }


def allocate(spark, order_lines, products):
    return stock.allocate_stock(
        make_df(spark, "at int, product_id string, quantity int", order_lines),
        make_df(spark, schemas.PRODUCTS.schema, products),
        ["at"],
    )


def test_assigns_first_matching_outcome_to_each_order_line(spark):
    items = [
        ("p", 4),
        ("p", 3),
        ("p", 1),
        ("p", 0),
        (None, None),
        (None, 1),
        ("new", 1),
    ]
    items += [("retired", 1), ("unsure", 1), ("oversold", 1), ("uncounted", 1)]
    catalog = [
        product("p", 5),
        product("retired", 5, False),
        product("unsure", 5, None),
    ]
    catalog += [product("oversold", -2), product("uncounted", None)]
    allocated_df = allocate(
        spark, [(seq, *item) for seq, item in enumerate(items)], catalog
    )
    assert rows(allocated_df.orderBy("at"), "outcome stock_after") == [
        ("accepted", 1),
        ("short", 1),
        ("accepted", 0),
        *[("invalid", None)] * 2,
        *[("unknown", None)] * 2,
        *[("inactive", None)] * 2,
        ("short", -2),
        ("short", 0),
    ]


@pytest.mark.parametrize(
    "opening, quantities",
    [
        pytest.param(
            700, random.Random(1).choices([1, 2, 3, 9], k=600), id="runs out midway"
        ),
        pytest.param(10**6, [3] * 600, id="never runs out"),
        pytest.param(-4, [1] * 600, id="starts below zero"),
        pytest.param(900, [1, 900] + [1] * 598, id="goes on after a bulk order fails"),
        pytest.param(
            400,
            [n for remaining in range(400, 100, -1) for n in (1, remaining)],
            id="short in every block",
        ),
    ],
)
def test_hot_key_block_allocation_matches_sequential_allocation(
    scattered, opening, quantities
):
    items = [("hot", quantity) for quantity in quantities] + [("a", 2), ("z", 3)] * 40
    order_lines = [(seq, *item) for seq, item in enumerate(items)]
    stock_levels = {"a": 11, "hot": opening, "z": 100}
    allocated_df = allocate(
        scattered, order_lines, [product(*entry) for entry in stock_levels.items()]
    )

    expected = []
    for seq, product_id, quantity in order_lines:
        in_stock = quantity <= stock_levels[product_id]
        stock_levels[product_id] -= quantity * in_stock
        expected.append(
            (seq, "accepted" if in_stock else "short", stock_levels[product_id])
        )
    assert_same_rows(rows(allocated_df, "at outcome stock_after"), expected)


def test_python_fallback_only_handles_lines_after_shortage_with_stock_remaining(
    spark, monkeypatch
):
    monkeypatch.setattr(
        stock, "_walk", lambda batches: (batch[:0] for batch in batches)
    )
    items = (
        [("ample", 3)] * 3
        + [("sold out", 2)] * 3
        + [("tight", 4), ("tight", 3), ("tight", 1)]
    )
    catalog = [product("ample", 9), product("sold out", 4), product("tight", 5)]
    allocated_df = allocate(
        spark, [(seq, *item) for seq, item in enumerate(items)], catalog
    )
    assert sorted(seq for (seq,) in rows(allocated_df, "at")) == list(range(7))


def test_both_jobs_write_long_session_as_single_record(spark, tmp_path):
    views = [
        event(
            "long",
            n,
            after(seconds=n),
            page_type="product_detail",
            product_id=f"p{n // 50_000}",
        )
        for n in range(50_001)
    ]
    folder = write_tables(
        tmp_path / "in",
        session_bounds=[("long", "u1", NOON, after(seconds=50_009), False, None, None)],
        page_events=views,
        cart_events=[event("long", 1, NOON, product_id="p1", quantity=2)],
    )
    feeds = Feeds(spark, folder)
    sessions_dir = str(tmp_path / "a")
    fulfilment_dir = str(tmp_path / "b")
    feed_tables.write_sessions(feeds, sessions_dir)
    order_fulfilment.run(feeds, ParquetShop(spark, folder).products, fulfilment_dir)
    for output_dir in (sessions_dir, fulfilment_dir):
        sessions_df = read_output(spark, output_dir, "sessions")
        assert rows(sessions_df, "page_views.view_duration viewed_products") == [
            ([1] * 50_000 + [9], ["p0", "p1"])
        ]
    assert rows(sessions_df, "cart_contents conversion_status") == [
        ({"p1": (2, None)}, "abandoned")
    ]


def test_exceeding_max_views_raises_error_with_session_id(spark):
    bounds_df = make_df(spark, schemas.SESSION_BOUNDS, [("crawler", "u1", NOON)])
    views_df = make_df(
        spark, schemas.PAGE_EVENTS, [event("crawler", n, NOON) for n in range(5)]
    )
    with pytest.raises(PySparkException, match="visit crawler has over 4 page views"):
        visits.assemble_sessions(bounds_df, views_df, max_views=4).collect()


@pytest.fixture
def folder(tmp_path):
    requested_items = [
        {"product_id": "p1", "quantity": n, "unit_price": money(10)} for n in (3, 1)
    ]
    return write_tables(
        tmp_path / "in",
        shop_products=[product("p1", 5), product("p2", 7, is_active=False)],
        session_bounds=[
            ("s1", "u1", NOON, after(minutes=1), True, money("0.10"), "paypal"),
            ("s2", "u2", NOON, None, True, None, None),
        ],
        page_events=[event("s1", 1, after(seconds=20), page_type="checkout")] * 2,
        cart_events=[
            event("s1", 1, NOON, product_id="p2", quantity=1, price=money("0.25")),
            event("s1", 2, NOON, product_id="p1", quantity=4, price=money(10)),
        ],
        order_requests=[
            ("r1", "u3", after(hours=1), requested_items, None, "gift_card")
        ],
    )


def test_writes_sessions_carts_and_orders_without_stock_check(spark, folder, tmp_path):
    def run_and_read(job, table_name):
        job(Feeds(spark, folder), str(tmp_path / table_name))
        return read_output(spark, str(tmp_path / table_name), table_name)

    sessions_df = run_and_read(feed_tables.write_sessions, "sessions")
    assert dict(rows(sessions_df, "session_id page_views.view_duration")) == {
        "s1": [40],
        "s2": [],
    }
    carts_df = run_and_read(feed_tables.write_carts, "carts")
    assert rows(carts_df) == [("s1", {"p1": (4, money(10)), "p2": (1, money("0.25"))})]
    orders_df = run_and_read(feed_tables.write_orders, "orders")
    assert dict(rows(orders_df, "session_id items.quantity")) == {
        "s1": [4, 1],
        None: [3, 1],
    }


def test_fulfilment_writes_sessions_orders_and_stock_idempotently(
    spark, folder, tmp_path
):
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        order_fulfilment.run(
            Feeds(spark, folder), ParquetShop(spark, folder).products, output_dir
        )

    orders_df = read_output(spark, output_dir, "orders")
    assert_same_rows(
        rows(
            orders_df,
            "order_id session_id payment_method items.product_id items.quantity total",
        ),
        [
            ("s1", "s1", "paypal", ["p1", "p2"], [4, 1], money("36.23")),
            ("r1", None, "gift_card", ["p1"], [1], money(10)),
        ],
    )
    sessions_df = read_output(spark, output_dir, "sessions")
    assert_same_rows(
        rows(
            sessions_df,
            "session_id page_views.view_duration cart_contents conversion_status",
        ),
        [
            ("s1", [40], {"p1": (4, money(10)), "p2": (1, money("0.25"))}, "converted"),
            ("s2", [], {}, "browsed"),
        ],
    )
    products_df = read_output(spark, output_dir, "products")
    assert dict(rows(products_df, "product_id current_stock")) == {"p1": 0, "p2": 6}
    assert read_metrics(spark, output_dir) == {
        "sessions": 2,
        "orders": 2,
        "stock_left": 6,
    }
