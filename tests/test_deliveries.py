"""Tests for reading JSON deliveries. The malformed records here are synthetic."""

import json
import re
from datetime import datetime

import pytest

from tests.support import make_df, money, rows, write_files
from tillroll.jobs import delivery_check
from tillroll.schemas import RAW_RECORDS, SESSIONS, TRANSACTIONS, USERS
from tillroll.sources import deliveries

USER_RECORDS = [{"user_id": f"u{n}", "geo_data": {"city": "Zürich"}} for n in (3, 1, 2)]


def parse(spark, entity, bodies):
    raw_df = make_df(
        spark, RAW_RECORDS, [("f", n, body) for n, body in enumerate(bodies)]
    )
    return deliveries.parse_records(raw_df, entity).orderBy("record_no")


@pytest.mark.parametrize(
    "content",
    [
        USER_RECORDS,
        json.dumps(USER_RECORDS),
        "\n " + json.dumps(USER_RECORDS, indent=2) + "\n",
    ],
    ids=["one per line", "array on one line", "indented array"],
)
def test_all_json_layouts_yield_same_records_in_order(spark, tmp_path, content):
    ignored_files = {"users_0.json.tmp": USER_RECORDS, "Users_1.json": USER_RECORDS}
    folder = write_files(tmp_path, {"users 0+é.json": content, **ignored_files})
    accepted_df, rejected_df = deliveries.ingest_delivery(spark, folder, USERS)
    assert rows(accepted_df.orderBy("position"), "file_name user_id geo_data.city") == [
        ("users 0+é.json", user_id, "Zürich") for user_id in ("u3", "u1", "u2")
    ]
    assert rejected_df.isEmpty()


def test_json_lines_file_starting_with_array_is_read_line_by_line(spark, tmp_path):
    folder = write_files(
        tmp_path, {"users_0.json": ["[1, 2]", USER_RECORDS[0]], "users_1.json": "[ ]\n"}
    )
    accepted_df, rejected_df = deliveries.ingest_delivery(spark, folder, USERS)
    assert rows(accepted_df, "user_id") == [("u3",)]
    assert rows(rejected_df, "file_name outcome body") == [
        ("users_0.json", "malformed", "[1, 2]")
    ]


@pytest.mark.parametrize("indent", [None, 2])
def test_rejects_only_malformed_array_elements(scattered, tmp_path, indent):
    scattered.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    users = [{"user_id": f"u{n}", "geo_data": {"city": f"c{n}"}} for n in range(1000)]
    users[300]["geo_data"] = float("nan")
    users[301] = {"geo_data": None, "user_id": "u301"}
    users[500:502] = ["garbage", {"user_id": "u501", "geo_data": "cut"}]
    text = json.dumps(users, indent=indent).replace('"garbage"', "{no: json}")
    text = re.sub(r'"cut"\s*}', '{"city": ["c', text)[:-6]
    accepted_df, rejected_df = deliveries.ingest_delivery(
        scattered, write_files(tmp_path, {"users.json": text}), USERS
    )

    malformed_indices = (300, 500, 501, 999)
    expected = [(f"u{n}",) for n in range(1000) if n not in malformed_indices]
    assert rows(accepted_df.orderBy("position"), "user_id") == expected
    assert accepted_df.select("position.offset").distinct().count() > 5
    bodies = [body for (body,) in rows(rejected_df.orderBy("position"), "body")]
    assert [re.findall(r"u\d+|no: json", body) for body in bodies] == [
        ["u300"],
        ["no: json"],
        ["u501"],
        ["u999"],
    ]


def test_preserves_record_order_across_file_splits(scattered, tmp_path):
    scattered.conf.set("spark.sql.files.maxPartitionBytes", "500")
    ids = [f"u{n}" for n in range(400)]
    folder = write_files(tmp_path, {"users.json": [{"user_id": key} for key in ids]})
    accepted_df, _ = deliveries.ingest_delivery(scattered, folder, USERS)
    assert accepted_df.select("position.offset").distinct().count() > 10
    assert [key for (key,) in rows(accepted_df.orderBy("position"), "user_id")] == ids


@pytest.mark.parametrize("style", [{}, {"indent": 2}, {"separators": (",", ":")}])
def test_splits_large_array_and_preserves_order(scattered, tmp_path, style):
    scattered.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    elements = [
        {"user_id": f"u{n}", "note": '}, {"user_id": "decoy"}]'} for n in range(300)
    ]
    elements[100:100] = [42, {"note": "fields reordered", "user_id": "v"}, None]
    folder = write_files(
        tmp_path, {"users é.json": json.dumps(elements, **style) + "\n"}
    )

    splits_df = (
        deliveries.read_records(scattered, folder, USERS)
        .select("position.offset")
        .distinct()
    )
    assert splits_df.count() > 5
    records = sorted(rows(deliveries.read_numbered_records(scattered, folder, USERS)))
    assert [
        (name, record_no, json.loads(body or "null"))
        for name, record_no, body in records
    ] == [
        ("users é.json", record_no, element)
        for record_no, element in enumerate(elements, 1)
    ]


def test_reassembles_records_split_at_nested_objects(spark, tmp_path):
    truncated = '{"user_id": "cut", "geo_data": {'
    child = {"user_id": "b", "children": [{"user_id": "x"}, {"user_id": "y"}]}
    parent = {
        "user_id": "parent",
        "children": [{"user_id": "a"}, child, {"user_id": "c"}],
    }
    files = {
        "users 0.json": f"[{truncated}, {json.dumps(parent)}, {json.dumps(USER_RECORDS[0])}]",
        "users 1.json": json.dumps(USER_RECORDS[1:])[:-1] + ",",
        "users 2.json": json.dumps([parent]),
    }
    accepted_df, rejected_df = deliveries.ingest_delivery(
        spark, write_files(tmp_path, files), USERS
    )
    sorted_df = accepted_df.orderBy("file_name", "position")
    assert [key for (key,) in rows(sorted_df, "user_id")] == [
        "parent",
        "u3",
        "u1",
        "u2",
        "parent",
    ]
    assert rows(rejected_df, "file_name body") == [("users 0.json", truncated)]


def test_duplicate_json_keys_keep_last_value(spark):
    body = (
        '{"session_id": "a", "session_id": "b", "geo_data": {"city": "x", "city": "y"}, '
        '"cart_contents": {"p": {"quantity": 1}, "p": {"quantity": 2, "quantity": 3}}}'
    )
    parsed_df = parse(spark.newSession(), SESSIONS, [body])
    assert rows(parsed_df, "outcome session_id geo_data.city cart_contents") == [
        ("ok", "b", "y", {"p": (3, None)})
    ]


def test_objects_and_arrays_are_not_cast_to_strings(spark):
    keys = [{"x": 1}, ["t1"], '{"x":1}', 7]
    parsed_df = parse(
        spark, TRANSACTIONS, [json.dumps({"transaction_id": key}) for key in keys]
    )
    assert rows(parsed_df, "outcome transaction_id") == [
        ("no_key", None),
        ("no_key", None),
        ("ok", '{"x":1}'),
        ("ok", "7"),
    ]


def test_transaction_records_are_typed_numbered_and_retain_rejected_text(
    spark, tmp_path
):
    transaction = {"transaction_id": "t1", "items": [{"quantity": "2"}]}
    files = {
        "transactions_0.json": ["cut {", transaction],
        "transactions_1.json": json.dumps([transaction, {}]),
    }
    records_df = delivery_check.transaction_records(spark, write_files(tmp_path, files))
    assert sorted(
        rows(records_df, "file_name record_no outcome body items.quantity")
    ) == [
        ("transactions_0.json", 1, "malformed", "cut {", None),
        ("transactions_0.json", 2, "ok", None, [2]),
        ("transactions_1.json", 1, "ok", None, [2]),
        ("transactions_1.json", 2, "no_key", "{}", None),
    ]


def test_record_must_be_single_valid_json_object(spark):
    valid = '{"user_id": "u"}'
    malformed = [
        None,
        "",
        "null",
        "42",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
    ]
    malformed += [
        f"{valid}]",
        f'{valid},"x":1',
        "{'user_id': 'u'}",
        '{"user_id": NaN}',
        '{"a": 1,}',
    ]
    missing_key = ["{}", '{"user_id": null}', '{"USER_ID": "u"}']
    parsed_df = parse(spark, USERS, [*malformed, *missing_key, f" {valid}\t"])
    assert rows(parsed_df, "outcome body user_id") == [
        *(("malformed", body, None) for body in malformed),
        *(("no_key", body, None) for body in missing_key),
        ("ok", None, "u"),
    ]


def test_unparseable_field_does_not_affect_other_fields(spark):
    record = {
        "timestamp": "2025-02-30T10:00:00",
        "items": [7, {"quantity": "two", "unit_price": "2.505"}, {"quantity": "3"}],
        "subtotal": "12,50",
        "discount": 1e1,
        "total": 81.74999999999999,
        "note": {"total": 1},
        "transaction_id": "t1",
    }
    parsed_df = parse(spark, TRANSACTIONS, [json.dumps(record)])
    assert rows(parsed_df, "outcome timestamp subtotal discount total") == [
        ("ok", None, None, money(10), money("81.75"))
    ]
    assert rows(parsed_df, "items.quantity items.unit_price") == [
        ([None, None, 3], [None, money("2.51"), None])
    ]


def test_timestamps_must_be_iso_with_optional_fractional_seconds(spark):
    raw_values = [
        "2025-02-10T07:51:34",
        "2025-02-10T07:51:34.5",
        "2025-02-10",
        "2025-02-10T07:51:34Z",
    ]
    parsed_df = parse(
        spark, TRANSACTIONS, [json.dumps({"timestamp": value}) for value in raw_values]
    )
    base_ts = datetime(2025, 2, 10, 7, 51, 34)
    expected = [base_ts, base_ts.replace(microsecond=500000), None, None]
    assert [ts for (ts,) in rows(parsed_df, "timestamp")] == expected


def test_parses_cart_from_object_or_key_value_pairs(spark):
    entry = {"quantity": 2, "price": 1.5}
    carts = [
        {"p": entry},
        [["p", {"quantity": 9}], [None, entry], ["p", entry]],
        {},
        [],
        5,
        None,
    ]
    parsed_df = parse(
        spark, SESSIONS, [json.dumps({"cart_contents": cart}) for cart in carts]
    )
    expected = {"p": (2, money("1.5"))}
    assert [cart for (cart,) in rows(parsed_df, "cart_contents")] == [
        expected,
        expected,
        {},
        {},
        None,
        None,
    ]


def test_returns_no_records_when_entity_files_are_missing(spark, tmp_path):
    assert rows(deliveries.read_records(spark, str(tmp_path), SESSIONS)) == []
