"""Test data builders and assertion helpers."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.plans import sizes
from tillroll.shop import Feeds

TABLE_SCHEMAS = {
    **{f"shop_{entity.name}": entity.schema for entity in schemas.ENTITIES},
    **Feeds.SCHEMAS,
}

NOON = datetime(2025, 1, 10, 12)


def multi_partition_session(spark):
    """Create a session that forces distributed plans on small inputs, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for conf_key in sizes.DEFAULT_LIMITS:
        session.conf.set(conf_key, "0")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def after(**elapsed):
    return NOON + timedelta(**elapsed)


def money(amount):
    return None if amount is None else Decimal(str(amount))


def line(product_id, quantity=1, unit_price=10):
    return {
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": money(unit_price),
        "subtotal": money(unit_price) * quantity,
    }


def order(
    transaction_id, user_id="u1", total=10, products=(), timestamp=NOON, **overrides
):
    return {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "timestamp": timestamp,
        "items": [line(product) for product in products],
        "total": money(total),
        **overrides,
    }


def session(
    session_id, user_id="u1", start_time=NOON, pages=(), load_seq=1, **overrides
):
    return {
        "session_id": session_id,
        "user_id": user_id,
        "start_time": start_time,
        "page_views": [{"page_type": page} for page in pages],
        "load_seq": load_seq,
        **overrides,
    }


def event(session_id, seq, timestamp, **overrides):
    return {"session_id": session_id, "seq": seq, "timestamp": timestamp, **overrides}


def make_arrow_table(schema, records):
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, schema, records):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_tables(data_dir, **tables):
    """Write all shop tables as Parquet. Tables default to empty; pass None to skip one."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        records = tables.get(name, [])
        if records is not None:
            pq.write_table(
                make_arrow_table(schema, records), f"{data_dir}/{name}.parquet"
            )
    return str(data_dir)


def write_files(data_dir, files):
    """Write text files. Lists are written one entry per line, with dicts serialized as JSON."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        if isinstance(content, list):
            lines = [
                json.dumps(entry) if isinstance(entry, dict) else entry
                for entry in content
            ]
            content = "".join(f"{text}\n" for text in lines)
        (Path(data_dir) / name).write_text(content, encoding="utf-8")
    return str(data_dir)


def run_sql(data_dir, query):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query)


def rows(df, columns="*"):
    """Collect the selected columns as tuples, preserving row order."""
    return [tuple(row) for row in df.select(columns.split()).collect()]


def assert_same_rows(actual, expected):
    """Assert that rows match regardless of order, with a 1e-12 tolerance for floats."""

    def sort_key(row):
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-12, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    expected = [
        tuple(map(approx_if_float, row)) for row in sorted(expected, key=sort_key)
    ]
    assert sorted(actual, key=sort_key) == expected


def get_executed_plan(df):
    """Execute the query and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
