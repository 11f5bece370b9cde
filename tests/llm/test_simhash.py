import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_own_columns,
    brute_force_components,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_df, rows
from tillroll.llm import simhash
from tillroll.sources.scratch import materialize

ALL_BITS = 2**64 - 1


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_near_duplicate(a, b):
    return ((a ^ b) & ALL_BITS).bit_count() <= 2


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    fixed_bits = 0
    for _ in range(3):
        masks = simhash.covering_masks(radius, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        for flip_mask in map(sum, combinations(free_bits, min(radius, len(free_bits)))):
            assert any(mask & flip_mask == 0 for mask in masks)
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        fixed_bits = masks[-1]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(30), rng.randint(0, 4)))
        for _ in range(900)
    )
    hashes = {rng.choice(centres) ^ flip_mask for flip_mask in flip_masks}
    edges = simhash.find_spanning_edges(
        make_df(spark, "fingerprint long", zip(hashes)), 2, bucket_size=6
    )
    expected = brute_force_components(
        hashes, (pair for pair in combinations(hashes, 2) if is_near_duplicate(*pair))
    )
    assert brute_force_components(hashes, rows(edges)) == expected
    assert 3 < len(set(expected.values())) < len(hashes)


def test_near_duplicate_groups_match_brute_force(spark):
    variants = [f"{prose(n % 8, 400)} {prose(n, n % 5)}" for n in range(60)]
    texts = [*variants, variants[0].upper(), prose(1, 60_000), *EDGE_CASE_TEXTS]
    hashes = list(map(fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    group_ids = brute_force_components(
        range(len(texts)),
        ((a, b) for a, b in pairs if is_near_duplicate(hashes[a], hashes[b])),
    )
    assert any(
        hashes[doc_id] != hashes[group_id] for doc_id, group_id in group_ids.items()
    )

    records = [
        *enumerate(texts),
        (9, texts[9]),
        (None, texts[8]),
        (None, "has no id at all"),
    ]
    expected = [
        (doc_id, hashes[doc_id], group_ids[doc_id]) for doc_id in [*group_ids, 9]
    ]
    expected += [
        (None, hashes[8], group_ids[8]),
        (None, fingerprint(records[-1][1]), None),
    ]
    groups = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, records))
    )
    actual = [
        (doc_id, signed & ALL_BITS, group_id)
        for doc_id, signed, group_id in rows(groups)
    ]
    assert Counter(actual) == Counter(expected)


def test_keeps_exactly_one_row_per_group(spark):
    duplicates = [(n, prose(1)) for n in range(10, 3000)]
    records = [
        *duplicates,
        (None, prose(1)),
        (5, prose(2)),
        (5, prose(2)),
        (7, None),
        (6, ""),
        (None, "x"),
    ]
    deduped = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, records))
    ).collect()
    assert Counter(row.doc_id for row in deduped) == Counter([10, 5, 6, None])
    assert all(map(has_own_columns, deduped))


def test_drop_near_duplicates_shuffles_text_once(spark):
    docs = materialize(documents(spark, [(n, prose(n % 5)) for n in range(20)]), "docs")
    plan = get_executed_plan(simhash.drop_near_duplicates(docs))
    assert plan[: plan.index("FileScan parquet [doc_id")].count("Exchange") == 1


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []
