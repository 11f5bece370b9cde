"""Tests for the load, export and table layout jobs. The malformed records here are synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import EDGE_CASE_TEXTS, EdgeCaseShop
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    get_executed_plan,
    make_df,
    rows,
    session,
    write_files,
    write_tables,
)
from tillroll import queries, schemas
from tillroll.jobs import (
    dataset_export,
    entity_load,
    product_merge,
    session_load,
    table_layout,
)
from tillroll.shop import ParquetShop, StoredShop, open_shop
from tillroll.sources import layouts, store, versions
from tillroll.sources.exports import (
    RECORDS_PER_COMPRESSED_FILE,
    read_entity_json,
    write_entity_json,
)
from tillroll.sources.outputs import read_metrics, read_output
from tillroll.sources.scratch import get_checkpoint_dir

DELIVERY = {
    "categories.json": [
        {"category_id": "c1", "subcategories": [{"profit_margin": 0.25}]}
    ],
    "products_0.json": [{"product_id": "p1"}, "cut {"],
    "products_1.json": [{"product_id": "p2"}, {"name": "no key"}],
    "users_0.json": [{"user_id": "u1"}],
    "transactions_0.json": [{"transaction_id": "t1"}],
}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("shop"), **EdgeCaseShop(2).tables())
    return ParquetShop(spark, folder)


def test_entity_load_overwrites_table_unless_keys_are_duplicated(spark, tmp_path):
    shop = StoredShop(spark, str(tmp_path / "store"))
    summary_df = entity_load.run(
        spark, write_files(tmp_path / "first", DELIVERY), shop.folder
    )
    assert ("products", 2, 4, 2, 0, "loaded", 2) in rows(summary_df)
    assert rows(shop.categories, "subcategories.profit_margin") == [([0.25],)]
    quarantine_df = read_output(
        spark, store.load_log_path(shop.folder, "entities"), "quarantine"
    )
    assert sorted(rows(quarantine_df, "file_name body")) == [
        ("products_0.json", "cut {"),
        ("products_1.json", '{"name": "no key"}'),
    ]

    changed_files = {"users_0.json": [{"user_id": "u2"}] * 2, "products_1.json": []}
    second_dir = write_files(tmp_path / "second", {**DELIVERY, **changed_files})
    assert ("users", 1, 2, 0, 1, "refused", 0) in rows(
        entity_load.run(spark, second_dir, shop.folder)
    )
    assert rows(shop.users, "user_id") == [("u1",)]
    assert rows(shop.products, "product_id") == [("p1",)]


def test_missing_entity_aborts_load_before_any_write(spark, tmp_path):
    incomplete_files = {
        name: lines for name, lines in DELIVERY.items() if "users" not in name
    }
    delivery_dir = write_files(tmp_path / "delivery", incomplete_files)
    summary_df = entity_load.run(spark, delivery_dir, str(tmp_path / "store"))
    assert rows(summary_df, "status row_count") == [("stopped", 0)] * 4
    assert not (tmp_path / "store").exists()


def test_session_load_requires_existing_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="session store"):
        session_load.run(spark, str(tmp_path), str(tmp_path / "store"))


def test_session_upsert_is_last_write_wins_and_idempotent(spark, tmp_path):
    def make_record(session_id, user_id="u1", start_time=NOON.isoformat()):
        return {"session_id": session_id, "user_id": user_id, "start_time": start_time}

    store_dir = str(tmp_path / "store")
    existing = [
        session("old", referrer="email", load_seq=9),
        session("kept", "u0", after(days=1)),
    ]
    initial_df = session_load.create_store(
        make_df(spark, schemas.SESSIONS.schema, existing), store_dir
    )
    assert_same_rows(
        rows(session_load.run(spark, str(tmp_path), store_dir)), rows(initial_df)
    )

    delivery_dir = write_files(
        tmp_path / "delivery",
        {
            "sessions_2.json": [
                make_record("earlier line"),
                make_record("winner"),
                make_record("x", None),
            ],
            "sessions_10.json": [
                make_record("earlier file"),
                make_record("y", start_time="soon"),
            ],
        },
    )
    first_df, second_df = (
        session_load.run(spark, delivery_dir, store_dir) for _ in range(2)
    )
    assert rows(second_df, "session_id referrer source_file") == [
        ("kept", None, None),
        ("winner", None, "sessions_2.json"),
    ]
    assert rows(second_df) == rows(first_df)
    log_dir = store.load_log_path(store_dir, "sessions")
    assert read_metrics(spark, log_dir) == {"records_put": 3, "records_rejected": 2}
    verification_df = read_output(spark, log_dir, "verification")
    assert (
        rows(verification_df, "rows_read row_key")
        == [(2, "u0_2025-01-11T12:00:00")] * 8
    )


def test_product_merge_is_idempotent(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    existing = [("p1", "old", "c1"), ("p2", "old", "c1")]
    product_merge.create_catalog(
        make_df(spark, schemas.PRODUCTS.schema, existing), store_dir
    )
    records = [{"product_id": key, "name": "new"} for key in ("p2", "p3")]
    delivery_dir = write_files(
        tmp_path / "delivery", {"products_0.json": [*records, "{"]}
    )

    first_df, second_df = (
        product_merge.run(spark, delivery_dir, store_dir) for _ in range(2)
    )
    assert sorted(rows(first_df, "product_id action name category_id")) == [
        ("p1", "kept", "old", "c1"),
        ("p2", "updated", "new", None),
        ("p3", "inserted", "new", None),
    ]
    assert_same_rows(rows(second_df.drop("action")), rows(first_df.drop("action")))
    quarantine_df = read_output(
        spark, store.load_log_path(store_dir, "products"), "quarantine"
    )
    assert rows(quarantine_df, "body") == [("{",)]


def test_export_round_trip(scattered, awkward, tmp_path):
    shop = ParquetShop(scattered, awkward.folder)
    exported = dataset_export.export(shop, str(tmp_path), sessions_per_file=50)
    for entity in schemas.ENTITIES:
        assert_same_rows(rows(exported.raw(entity)), rows(shop.raw(entity)))

    chunks = [
        path.read_text().splitlines()
        for path in Path(exported.folder).glob("sess*/*.json")
    ]
    assert len(chunks) > 1 and max(map(len, chunks)) == 50
    for record in map(json.loads, chunks[0]):
        assert list(record) == schemas.SESSIONS.schema.names
        assert isinstance(record["cart_contents"], dict | None)


def test_compressed_export_round_trip(scattered, awkward, tmp_path):
    shop = ParquetShop(scattered, awkward.folder)
    exported = dataset_export.export(
        shop, str(tmp_path), sessions_per_file=50, compression="gzip"
    )
    for entity in schemas.ENTITIES:
        assert_same_rows(rows(exported.raw(entity)), rows(shop.raw(entity)))

    part_files = list(Path(exported.folder).glob("sess*/*.json.gz"))
    record_counts = [
        len(gzip.decompress(path.read_bytes()).splitlines()) for path in part_files
    ]
    assert len(record_counts) > 1 and max(record_counts) == 50


@pytest.mark.parametrize("name", ["batch_analytics_job", "dataset_export_job"])
def test_exported_json_is_compressed_on_disk(spark, tmp_path, name):
    sessions = [
        session(f"s{n}", pages=["home", "cart"], load_seq=n) for n in range(200)
    ]
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    queries.discover_queries()[name](
        spark, write_tables(tmp_path, shop_sessions=sessions)
    )

    [export_dir] = set(checkpoint_dir.glob("export-*")) - existing_paths
    part_files = list(export_dir.glob("*/sessions_all.json/part-*"))
    records = [text for (text,) in rows(spark.read.text(list(map(str, part_files))))]
    assert [len(json.loads(text)["page_views"]) for text in records] == [2] * 200
    assert sum(path.stat().st_size for path in part_files) < sum(map(len, records)) / 5


def test_large_compressed_entity_is_read_in_multiple_partitions(spark, tmp_path):
    count = RECORDS_PER_COMPRESSED_FILE + 1
    users_df = spark.range(0, count, numPartitions=1).selectExpr("'u' || id AS user_id")
    write_entity_json(users_df, str(tmp_path), schemas.USERS, compression="gzip")
    reloaded_df = read_entity_json(spark, str(tmp_path), schemas.USERS)
    assert (reloaded_df.count(), reloaded_df.rdd.getNumPartitions()) == (count, 2)


def test_reexport_excludes_stale_part_files(spark, awkward, tmp_path):
    export_dir = str(tmp_path / "export")
    dataset_export.export(awkward, export_dir, sessions_per_file=50)
    small_shop_dir = write_tables(tmp_path / "smaller", shop_sessions=[session("only")])
    dataset_export.export(ParquetShop(spark, small_shop_dir), export_dir)
    assert rows(open_shop(spark, export_dir).raw(schemas.SESSIONS), "session_id") == [
        ("only",)
    ]


@pytest.mark.parametrize("indent", [None, 2])
@pytest.mark.parametrize("session_kind", ["spark", "scattered"])
def test_read_entity_json_supports_array_files(request, tmp_path, session_kind, indent):
    users = [
        {"user_id": key, "last_active": "2025-01-10T12:00:00"}
        for key in ("u1", "u2", "u3")
    ]
    files = {
        "users.json": json.dumps(users[:2], indent=indent),
        "users_1.json": users[2:],
    }
    spark = request.getfixturevalue(session_kind)
    users_df = read_entity_json(spark, write_files(tmp_path, files), schemas.USERS)
    assert rows(users_df.orderBy("load_seq"), "user_id last_active") == [
        (key, NOON) for key in ("u1", "u2", "u3")
    ]


def test_deduplication_falls_back_to_file_then_record_order_without_load_seq(
    scattered, tmp_path
):
    def make_user(user_id, city, **extra_fields):
        return {"user_id": user_id, "geo_data": {"city": city}, **extra_fields}

    scattered.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    files = {
        "users_0.json": [
            make_user("u3", "new", load_seq=9),
            *(make_user(f"u{n % 2}", str(n)) for n in range(200)),
        ],
        "users_1 é.json": json.dumps([make_user("u1", "old"), make_user("u1", "new")]),
        "users_2.json": [make_user("u3", "old", load_seq=8)],
    }
    users_df = open_shop(scattered, write_files(tmp_path, files)).users
    assert dict(rows(users_df, "user_id city")) == {
        "u0": "198",
        "u1": "new",
        "u3": "new",
    }


def test_truncated_array_loads_all_but_last_record(spark, tmp_path):
    text = json.dumps([{"user_id": f"u{n}"} for n in range(1000)])[:-6]
    delivery_dir = write_files(tmp_path / "delivery", {"users.json": text})
    summary_df = entity_load.run(
        spark, delivery_dir, str(tmp_path / "store"), [schemas.USERS]
    )
    assert rows(summary_df, "records rejected status row_count") == [
        (1000, 1, "loaded", 999)
    ]


def test_clustered_tables_support_partition_and_product_lookups(
    spark, awkward, tmp_path
):
    table_layout.run(awkward, str(tmp_path))
    version_dir = versions.current(spark, str(tmp_path))

    products = rows(awkward.products, "product_id category_id")
    for category in [None, *EDGE_CASE_TEXTS]:
        partition_df = layouts.read_partition(
            spark, version_dir, layouts.PRODUCTS, category
        )
        expected = [
            (key,)
            for key, category_id in products
            if (category_id or None) == (category or None)
        ]
        assert_same_rows(rows(partition_df, "product_id"), expected)

    january_df = layouts.read_partition(
        spark, version_dir, layouts.TRANSACTIONS, "2025-01"
    )
    assert "PartitionFilters: [(slice_folder" in get_executed_plan(january_df)
    for path in tmp_path.glob("*/transactions/*2025-01/*.parquet"):
        days = [ts.date() for ts in pq.read_table(path)["timestamp"].to_pylist()]
        assert days == sorted(days) and len(set(days)) > 1

    transactions = rows(awkward.transactions, "transaction_id items.product_id")
    matched_df = table_layout.find_transactions_by_product(
        spark, str(tmp_path), "prod_00001"
    )
    expected = [
        (key,)
        for key, product_ids in transactions
        if "prod_00001" in (product_ids or [])
    ]
    assert_same_rows(rows(matched_df, "transaction_id"), expected)
