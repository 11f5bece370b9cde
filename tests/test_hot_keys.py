"""Tests that the skew-handling strategies return exact results and distribute work across tasks."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from tests.support import assert_same_rows, get_executed_plan, make_df, rows
from tillroll.operators.cleaning import latest_version
from tillroll.plans.lookup import join_dimension
from tillroll.plans.ordered import (
    BLOCK,
    NearestValue,
    RunningTotal,
    split_into_blocks,
    scan_in_order,
)
from tillroll.plans.pairs import (
    count_candidate_pairs,
    generate_member_pairs,
    generate_candidate_pairs,
    get_top_partners,
)
from tillroll.plans.sizes import has_hot_key

GROUPS_SCHEMA = "group string, members array<string>"


@pytest.mark.parametrize("session_kind", ["spark", "scattered"])
def test_hot_key_scans_match_sequential_reference(request, session_kind):
    spark = request.getfixturevalue(session_kind)
    rng = random.Random(3)
    keys = rng.choices(["a", "b", "hot", "x", "z"], [1, 1, 12, 3, 1], k=400)
    # The mark column is sparse enough that some blocks contain only nulls.
    records = [
        (key, seq, rng.randint(-2, 9), f"mark {seq}" if seq % 131 == 7 else None)
        for seq, key in enumerate(keys)
    ]
    result_df = scan_in_order(
        make_df(spark, "key string, at int, amount int, mark string", records),
        keys=["key"],
        order=["at"],
        scans={
            "total": RunningTotal("amount"),
            "before": NearestValue("mark"),
            "behind": NearestValue("mark", ahead=True),
        },
    )
    assert bool(result_df.inputFiles()) == (session_kind == "scattered")

    expected = []
    for key, seq, amount, mark in records:
        partition = [record for record in records if record[0] == key]
        total = sum(record[2] for record in partition if record[1] <= seq)
        preceding = [
            None,
            *(record[3] for record in partition if record[1] < seq and record[3]),
        ]
        following = [
            *(record[3] for record in partition if record[1] > seq and record[3]),
            None,
        ]
        expected.append((key, seq, amount, mark, total, preceding[-1], following[0]))
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize(
    "total, keys, is_hot",
    [(0, 1, False), (9000, 3, False), (900_000, 3, True), (2_000_000, 9, False)],
)
def test_hot_key_must_exceed_absolute_and_relative_thresholds(
    spark, total, keys, is_hot
):
    events_df = spark.range(total).select((col("id") % keys).alias("key"))
    assert has_hot_key(events_df, ["key"]) == is_hot


def test_splits_hot_key_into_balanced_blocks(scattered):
    events_df = scattered.range(8000).select(lit("hot").alias("key"), "id")
    block_sizes = dict(
        rows(split_into_blocks(events_df, ["key"], ["id"]).groupBy(BLOCK).count())
    )
    assert len(block_sizes) == 8 and max(block_sizes.values()) < 1500


def test_latest_version_partially_deduplicates_before_shuffle(spark):
    key = when(col("id") > 0, "hot").alias("key")
    latest_df = latest_version(
        spark.range(1000).select(key, col("id").alias("load_seq")), "key"
    )
    assert dict(rows(latest_df)) == {"hot": 999, None: 0}
    pre_shuffle_plan = get_executed_plan(latest_df).split("Exchange", 1)[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_dimension_uses_skew_join_with_deduplicated_dimension(scattered, how):
    scattered.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    scattered.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    scattered.conf.set("spark.sql.shuffle.partitions", "64")
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 900).alias("key")
    fact_df = scattered.range(30_000, numPartitions=8).select(
        join_key, md5(F.hex("id")).alias("text")
    )
    versions_df = scattered.range(1600).select((col("id") % 800).alias("key"), "id")
    dimension_df = latest_version(
        versions_df.withColumnRenamed("id", "load_seq"), "key"
    )

    joined_df = join_dimension(fact_df, dimension_df, ["key"], how)
    assert "skew=true" in get_executed_plan(joined_df)
    assert Counter(rows(joined_df)) == Counter(
        rows(fact_df.join(dimension_df, "key", how))
    )


def random_groups(seed):
    rng = random.Random(seed)
    members = [None, *(f"m{n}" for n in range(25))]
    sizes = rng.choices([0, 1, 2, 3, 4, 5, 12, 40], k=40)
    groups = [(f"g{n}", rng.choices(members, k=size)) for n, size in enumerate(sizes)]
    return [*groups, ("no list", None)]


def count_pairs(groups):
    counts = Counter()
    for _, members in groups:
        non_null_members = sorted(member for member in members or [] if member)
        counts.update(
            pair for pair in combinations(non_null_members, 2) if pair[0] != pair[1]
        )
    return counts


@pytest.mark.parametrize("tile", [4, 256])
def test_pair_counts_match_with_and_without_tiling(scattered, tile):
    groups = random_groups(1)
    pairs_df = (
        generate_member_pairs(make_df(scattered, GROUPS_SCHEMA, groups), tile)
        .groupBy("a", "b")
        .sum("times")
    )
    assert {(a, b): count for a, b, count in pairs_df.collect()} == count_pairs(groups)


@pytest.mark.parametrize("needed", [1, 2, 5, 10])
def test_candidates_include_all_frequent_pairs_with_exact_counts(scattered, needed):
    groups = [
        (group, list(dict.fromkeys(members or [])))
        for group, members in random_groups(2)
    ]
    candidates_df = generate_candidate_pairs(
        make_df(scattered, GROUPS_SCHEMA, groups), needed, tile=4
    )
    counts = Counter(rows(candidates_df, "a b"))
    expected_counts = count_pairs(groups)
    assert {
        pair for pair, count in expected_counts.items() if count >= needed
    } <= counts.keys()
    assert all(expected_counts[pair] == count for pair, count in counts.items())
    counts_df = count_candidate_pairs(
        make_df(scattered, GROUPS_SCHEMA, groups), needed, tile=4
    )
    assert {(a, b): count for a, b, count in rows(counts_df)} == counts


@pytest.mark.parametrize("group_count", [6, 41])
def test_top_partners_match_brute_force_ranking(spark, group_count):
    large_group = (
        "wholesale",
        [*(f"m{n}" for n in range(15, 45)), "m44", "m44", "m40", None],
    )
    groups = [*random_groups(3)[:group_count], large_group]
    eligible = [f"m{n}" for n in range(45) if n % 3]
    result_df = get_top_partners(
        make_df(spark, GROUPS_SCHEMA, groups),
        make_df(spark, "partner string", zip(eligible)),
        3,
        tile=4,
    )

    partners = defaultdict(list)
    for pair, count in count_pairs(groups).items():
        for member, partner in (pair, pair[::-1]):
            if partner in eligible:
                partners[member].append((-count, partner))
    expected = [
        (member, rank, partner, -neg_count)
        for member, candidates in partners.items()
        for rank, (neg_count, partner) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert_same_rows(rows(result_df, "member rank partner count"), expected)


def test_top_partners_avoid_pair_explosion_for_large_group(spark):
    all_members = [f"m{n:05d}" for n in range(30_000)]
    groups_df = make_df(spark, GROUPS_SCHEMA, [("wholesale", all_members)])
    result_df = get_top_partners(
        groups_df, make_df(spark, "partner string", zip(all_members)), 1
    )
    assert dict(rows(result_df.groupBy("partner").count())) == {
        "m00000": 29_999,
        "m00001": 1,
    }


def test_candidate_pairs_avoid_pair_explosion_for_single_large_group(scattered):
    all_members = [f"m{n}" for n in range(20_000)]
    groups_df = make_df(
        scattered, GROUPS_SCHEMA, [("crawler", all_members), ("visitor", ["m1", "m2"])]
    )
    assert_same_rows(
        rows(generate_candidate_pairs(groups_df, 2), "group a b"),
        [("crawler", "m1", "m2"), ("visitor", "m1", "m2")],
    )
