import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import has_own_columns, with_conflicting_columns
from tests.support import make_df, rows
from tillroll.llm import sharding

SCHEMA = (
    "doc_id long, text string, source string, x double, y double, size long, day date"
)


def assign(spark, records, dimensions, **kwargs):
    docs = with_conflicting_columns(make_df(spark, SCHEMA, records))
    return sharding.assign_shards(
        docs, list(map(col, dimensions)), col("size"), col("text"), **kwargs
    )


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.collect():
        assert has_own_columns(row)
        shards[row.shard].append(row)
    for members in shards.values():
        assert sorted(row.slot for row in members) == list(range(len(members)))
    return shards


def test_grid_is_split_into_quadrants_along_widest_dimension(spark):
    points = [(x, y) for x in range(10) for y in range(10)]
    records = [
        (n, str(n), "web", float(x), 1000.0 * y, 5) for n, (x, y) in enumerate(points)
    ]
    shards = group_by_shard(
        assign(spark, records, ["source", "x", "y"], target_bytes=125)
    )
    quadrants = {
        shard: {(row.x >= 5, row.y >= 5000) for row in members}
        for shard, members in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_median_is_weighted_by_bytes(spark, tmp_path):
    records = [
        (n, str(n), None, float(n), None, size)
        for n, size in enumerate([1] * 60 + [20] * 3)
    ]
    sharded_df = assign(spark, records, ["x"], shards=2)
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    second_shard_df = spark.read.parquet(str(tmp_path / "out" / "shard=1"))
    assert sorted(rows(second_shard_df, "doc_id")) == [(60,), (61,), (62,)]


def test_splits_hot_keys_and_large_duplicate_groups_but_not_small_groups(spark):
    rng = random.Random(1)
    edge_case_values = [None, float("nan"), float("inf"), -1.0, 2.5]
    records = [
        (
            n,
            f"text {n // 3}",
            rng.choice(["hot", "hot", "a", None]),
            rng.choice(edge_case_values),
            0.0,
            10 + n // 3 % 20,
            rng.choice([None, date(2025, 1, 1 + n % 28)]),
        )
        for n in range(3000)
    ]
    records += [(n, "flood", "hot", 2.5, 0.0, 20) for n in range(3000, 4500)]
    records += [(None, None, None, None, None, None)] * 3 + [records[0]]
    shards = group_by_shard(assign(spark, records, ["source", "x", "day"], shards=5))

    sizes = [sum(row.size or 1 for row in shards[shard]) for shard in range(5)]
    assert sum(map(len, shards.values())) == len(records) and max(sizes) < 1.02 * min(
        sizes
    )
    shards_by_text = defaultdict(set)
    for shard, members in shards.items():
        for row in members:
            shards_by_text[row.text].add(shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == ["flood"]


@pytest.mark.parametrize("count", [0, 1])
def test_too_few_rows_leave_shards_empty(spark, count):
    shards = group_by_shard(
        assign(spark, [(1, "long", "web", 0.0, 0.0, 10**9)][:count], ["x"], shards=3)
    )
    assert len(shards) == count and set(shards) <= {0, 1, 2}


@pytest.mark.parametrize(
    "amount", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}]
)
def test_requires_exactly_one_of_shards_or_target_bytes(spark, amount):
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        assign(spark, [], ["x"], **amount)
