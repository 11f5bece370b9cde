"""Tests for streaming tables, covering restarts, crash recovery, duplicates and late data."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    after,
    make_arrow_table,
    assert_same_rows,
    event,
    make_df,
    money,
    order,
    rows,
    session,
)
from tillroll import schemas
from tillroll.sources import versions
from tillroll.streaming import clicks, orders, running
from tillroll.streaming.inputs import read_file_stream, replay
from tillroll.streaming.running import StreamConfig
from tillroll.streaming.sessions import SessionUpsert

FIRST_ORDER = order("t1", "u1", 60, ["a", "a", "b"], payment_method="card")
UNPRICED_ORDER = order(
    "t2", "u1", None, ["a", "b"], after(hours=1), payment_method="card"
)
LATE_ORDER = order("t3", None, 5, ["b", None], after(days=-20))

JOIN_STATE_V2_CONF = {"spark.sql.streaming.join.stateFormatVersion": "2"}


class StreamInputFolder:
    """An input directory for a file stream that reads one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = count()
        self.stream = read_file_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, *records):
        staging_path = self.folder / "_arriving"
        pq.write_table(make_arrow_table(self.schema, records), staging_path)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")


def crash_after_next_merge(live_table, stream):
    """Fail the query after a batch is merged but before it is committed to the checkpoint."""
    original_apply = live_table.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise ConnectionError("lost the cluster")

    live_table.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        live_table.follow(stream)


def run_crash_recovery(spark, tmp_path, make_table, schema, first_batch, second_batch):
    """Process the first batch, crash during the second, then restart with both redelivered."""
    source = StreamInputFolder(spark, tmp_path / "inbox", schema)
    table_path = str(tmp_path / "table")
    source.deliver(*first_batch)
    make_table(spark, table_path).follow(source.stream)
    source.deliver(*second_batch)
    crash_after_next_merge(make_table(spark, table_path), source.stream)
    source.deliver(*second_batch, *first_batch)
    return make_table(spark, table_path).follow(source.stream)


def run_order_crash_recovery(spark, tmp_path, make_table):
    schema = schemas.TRANSACTIONS.schema
    return run_crash_recovery(
        spark,
        tmp_path,
        make_table,
        schema,
        [FIRST_ORDER, FIRST_ORDER],
        [UNPRICED_ORDER, FIRST_ORDER, LATE_ORDER],
    )


def test_daily_revenue(spark, tmp_path):
    assert_same_rows(
        rows(run_order_crash_recovery(spark, tmp_path, orders.DailyRevenue)),
        [(date(2025, 1, 10), "card", 2, 60, 0), (date(2024, 12, 21), None, 1, 5, 0)],
    )


def test_customer_value(spark, tmp_path):
    result_df = run_order_crash_recovery(spark, tmp_path, orders.CustomerValue)
    assert_same_rows(
        rows(result_df, "user_id order_count clv_score customer_segment last_purchase"),
        [
            ("u1", 2, 120, "Silver", after(hours=1)),
            (None, 1, 5, "Bronze", after(days=-20)),
        ],
    )


def test_product_pairs(spark, tmp_path):
    result_df = run_order_crash_recovery(spark, tmp_path, orders.ProductPairs)
    assert rows(result_df) == [("a", "b", 3, after(hours=1))]


def test_category_revenue(spark, tmp_path):
    products_df = make_df(
        spark, schemas.PRODUCTS.schema, [("a", "A", "c"), ("b", "B", "c")]
    )
    categories_df = make_df(spark, schemas.CATEGORIES.schema, [("c", "Office")])

    def make_table(spark, table_path):
        return orders.CategoryRevenue(spark, table_path, products_df, categories_df)

    assert_same_rows(
        rows(run_order_crash_recovery(spark, tmp_path, make_table)),
        [("2025-01", "c", "Office", 2, 5, 50), ("2024-12", "c", "Office", 1, 1, 10)],
    )


def test_session_upsert_keeps_latest_version_with_out_of_order_updates(spark, tmp_path):
    first_batch = [session("newer", load_seq=5), session("older", "u2", load_seq=1)]
    second_batch = [session("older", load_seq=4), session("newer", "u2", load_seq=2)]
    result_df = run_crash_recovery(
        spark,
        tmp_path,
        SessionUpsert,
        schemas.SESSIONS.schema,
        first_batch,
        second_batch,
    )
    assert_same_rows(
        rows(result_df, "user_id session_id"), [("u1", "newer"), ("u2", "newer")]
    )


def test_hourly_funnel_counts_session_once_per_hour_and_stage(spark, tmp_path):
    first_batch = [event("s1", 1, NOON, page_type="cart"), event("s2", 1, NOON)]
    second_batch = [
        event("s1", n, after(minutes=20 * n), page_type="cart") for n in (2, 3)
    ]
    result_df = run_crash_recovery(
        spark,
        tmp_path,
        clicks.HourlyFunnel,
        schemas.PAGE_EVENTS,
        first_batch,
        second_batch,
    )
    assert_same_rows(
        rows(result_df), [(NOON, 3, 2, 0, 1, 0, 0), (after(hours=1), 1, 1, 0, 1, 0, 0)]
    )


def test_late_page_view_merges_two_activity_sessions(spark, tmp_path):
    after_session_gap = after(minutes=90, microseconds=1)
    first_batch = [
        event("s1", 1, NOON),
        event("s1", 3, after(minutes=60), page_type="cart"),
        event("s1", 4, after_session_gap, page_type="home"),
        event("untouched", 1, NOON, page_type="home"),
    ]
    late_batch = [event("s1", 2, after(minutes=30), page_type="checkout")]
    result_df = run_crash_recovery(
        spark,
        tmp_path,
        clicks.ActivitySessionizer,
        schemas.PAGE_EVENTS,
        first_batch,
        late_batch,
    )
    assert_same_rows(
        rows(
            result_df,
            "session_id first_view page_count entry_page exit_page reached_checkout",
        ),
        [
            ("s1", NOON, 3, None, "cart", True),
            ("s1", after_session_gap, 1, "home", "home", False),
            ("untouched", NOON, 1, "home", "home", False),
        ],
    )


def test_view_to_cart_matches_once_regardless_of_arrival_order(spark, tmp_path):
    def view(seq, **elapsed):
        return event(
            "s", seq, after(**elapsed), page_type="product_detail", product_id="p"
        )

    def add(seq, **elapsed):
        return event("s", seq, after(**elapsed), product_id="p", quantity=1)

    page_source = StreamInputFolder(spark, tmp_path / "pages", schemas.PAGE_EVENTS)
    cart_source = StreamInputFolder(spark, tmp_path / "carts", schemas.CART_EVENTS)
    view_to_cart = clicks.ViewToCart(spark, str(tmp_path / "table"))
    page_source.deliver(view(1, minutes=5))
    cart_source.deliver(add(1, minutes=15), add(2, minutes=15, microseconds=1))
    assert rows(
        view_to_cart.follow(page_source.stream, cart_source.stream), "view_seq cart_seq"
    ) == [(1, 1)]

    page_source.deliver(view(1, minutes=5), view(2, minutes=15))
    cart_source.deliver(add(1, minutes=15), add(3, minutes=5))
    assert_same_rows(
        rows(
            view_to_cart.follow(page_source.stream, cart_source.stream),
            "view_seq cart_seq seconds_to_cart",
        ),
        [(1, 1, 600), (1, 3, 0), (2, 1, 0), (2, 2, money("0.000001"))],
    )


@pytest.mark.parametrize("began_with_four_stores", [False, True])
def test_join_uses_one_state_store_per_partition_unless_checkpoint_has_v2_state(
    spark, tmp_path, monkeypatch, began_with_four_stores
):
    def make_duplicated_events(**extra_fields):
        event_values = [
            ("s", 1, NOON, "p"),
            ("s", 2, NOON, None),
            ("s", 3, None, "p"),
            ("s", None, NOON, ""),
            (None, 1, NOON, "p"),
        ]
        return 2 * [
            event(*args, product_id=product_id, **extra_fields)
            for *args, product_id in event_values
        ]

    page_source = StreamInputFolder(spark, tmp_path / "pages", schemas.PAGE_EVENTS)
    cart_source = StreamInputFolder(spark, tmp_path / "carts", schemas.CART_EVENTS)
    view_to_cart = clicks.ViewToCart(spark, str(tmp_path / "table"))
    page_source.deliver()
    cart_source.deliver(*make_duplicated_events(quantity=1))
    with monkeypatch.context() as patch:
        if began_with_four_stores:
            patch.setattr(
                running, "_STATE_ON_DISK", running._STATE_ON_DISK | JOIN_STATE_V2_CONF
            )
        assert rows(view_to_cart.follow(page_source.stream, cart_source.stream)) == []

    page_source.deliver(*make_duplicated_events(page_type="product_detail"))
    result_df = view_to_cart.follow(page_source.stream, cart_source.stream)
    assert_same_rows(
        rows(result_df, "view_seq cart_seq product_id"), [(1, 1, "p"), (None, None, "")]
    )
    partition_changelogs = (tmp_path / "table/_progress/state").glob(
        "*/1/**/1.changelog"
    )
    dedup_stores = 2
    join_stores = 4 if began_with_four_stores else 1
    assert len(list(partition_changelogs)) == dedup_stores + join_stores


def test_rerun_without_new_files_publishes_no_new_version(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.TRANSACTIONS.schema)
    source.deliver(FIRST_ORDER)
    table_path = str(tmp_path / "table")
    for _ in range(2):
        orders.DailyRevenue(spark, table_path).follow(source.stream)
    assert len(versions.list_published_versions(spark, table_path)) == 1


def test_running_stream_processes_files_as_they_arrive(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.SESSIONS.schema)
    live_table = SessionUpsert(spark, str(tmp_path / "store"))
    query = live_table.start(source.stream, StreamConfig(every="100 milliseconds"))
    try:
        for expected_count, user_id in enumerate(["u1", "u2"], 1):
            source.deliver(session("s", user_id))
            query.processAllAvailable()
            assert live_table.table.read().count() == expected_count
    finally:
        query.stop()


def test_most_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.TRANSACTIONS.schema)
    source.deliver(*[FIRST_ORDER, FIRST_ORDER, LATE_ORDER] * 10_000)
    live_table = orders.DailyRevenue(spark, str(tmp_path / "table"))
    query = live_table.start(source.stream)
    query.awaitTermination()
    state_operators = {op.operatorName: op for op in query.lastProgress.stateOperators}
    assert 0 < state_operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10
    assert sorted(rows(live_table.table.read(), "transactions revenue")) == [
        (1, 5),
        (1, 60),
    ]


def test_state_uses_rocksdb_and_all_shuffle_partitions_for_small_input(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.TRANSACTIONS.schema)
    source.deliver(FIRST_ORDER)
    original_conf = spark.conf.getAll
    live_table = orders.DailyRevenue(spark, str(tmp_path / "table"))
    query = live_table.start(source.stream)
    assert spark.conf.getAll == original_conf

    query.awaitTermination()
    state_store_configs = {
        (op.numShufflePartitions, "rocksdbPutCount" in op.customMetrics)
        for op in query.lastProgress.stateOperators
    }
    assert state_store_configs == {(8, True)}


def test_deduplication_uses_one_state_lookup_per_new_row(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.TRANSACTIONS.schema)
    source.deliver(order(None), *(order(f"t{n}") for n in range(99)))
    live_table = orders.CustomerValue(spark, str(tmp_path / "table"))
    query = live_table.start(source.stream)
    query.awaitTermination()
    metrics = {
        op.operatorName: op.customMetrics for op in query.lastProgress.stateOperators
    }
    assert (
        metrics["dedupe"]["rocksdbGetCount"]
        == metrics["dedupe"]["rocksdbPutCount"]
        == 100
    )
    assert rows(live_table.table.read(), "user_id order_count") == [("u1", 100)]


def test_state_stores_do_not_preallocate_disk_space(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.TRANSACTIONS.schema)
    source.deliver(FIRST_ORDER)
    orders.DailyRevenue(spark, str(tmp_path / "table")).follow(source.stream)
    local_dir = spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    manifest_stats = [
        path.stat()
        for path in Path(local_dir).glob("StateStoreId*/workingDir*/MANIFEST-*")
    ]
    assert max(stat.st_blocks * 512 - stat.st_size for stat in manifest_stats) < 2**20


@pytest.mark.parametrize("files", [1, 6])
def test_history_is_replayed_in_multiple_micro_batches(spark, tmp_path, files):
    source = StreamInputFolder(spark, tmp_path / "history", schemas.TRANSACTIONS.schema)
    for file_index in range(files):
        source.deliver(*(order(f"t{file_index}-{n}") for n in range(6 // files)))
    table_path = str(tmp_path / "table")
    history_stream = replay(spark, str(source.folder), source.schema)
    result_df = orders.DailyRevenue(spark, table_path).follow(history_stream)
    assert rows(result_df, "transactions") == [(6,)]
    assert len(versions.list_published_versions(spark, table_path)) == 3
