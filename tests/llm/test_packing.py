import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_own_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows
from tillroll.llm import packing
from tillroll.llm.packing_plan import pack_best_fit_decreasing, plan_sequences
from tillroll.llm.vocabularies import get_vocabulary_path

PIECES_SCHEMA = "doc_id long, piece int, length long"
COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=15)


def sequences(plan):
    return [
        sorted(pattern.pieces.elements())
        for pattern in plan
        for _ in range(pattern.sequences)
    ]


@settings(deadline=None, database=None)
@given(COUNTS)
def test_plan_uses_each_piece_once_and_respects_capacity(counts):
    planned = sequences(plan_sequences(counts, 40))
    assert Counter(length for lengths in planned for length in lengths) == counts
    assert all(0 < sum(lengths) <= 40 for lengths in planned)


@settings(deadline=None, database=None)
@given(COUNTS)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 40), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    assert sorted(map(sum, sequences(pack_best_fit_decreasing(counts, 40)))) == sorted(
        bin_loads
    )


def test_remaining_capacity_is_filled_with_up_to_three_available_pieces():
    assert sequences(plan_sequences({90: 1, 10: 1}, 100)) == [[10, 90]]
    assert sequences(plan_sequences({60: 1, 39: 1, 20: 2}, 100)) == [[20, 20, 60], [39]]
    assert sequences(plan_sequences({70: 1, 29: 1, 10: 3}, 100)) == [
        [10, 10, 10, 70],
        [29],
    ]
    assert sequences(plan_sequences({60: 1, 39: 1, 20: 1}, 100)) == [[39, 60], [20]]


def test_exact_complements_beat_best_fit_on_its_worst_case():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        len(sequences(plan_sequences(counts, 100))),
        len(sequences(pack_best_fit_decreasing(counts, 100))),
    ) == (9, 11)


@pytest.mark.parametrize("copies", [1, 10**7])
def test_realistic_lengths_pack_near_optimally_at_any_scale(copies):
    rng = random.Random(1)
    lengths = Counter(int(rng.lognormvariate(6.5, 1)) % 4096 + 1 for _ in range(20_000))
    plan = plan_sequences(
        {length: count * copies for length, count in lengths.items()}, 4096
    )
    lower_bound = sum(lengths.elements()) * copies / 4096
    assert sum(pattern.sequences for pattern in plan) <= 1.002 * lower_bound
    assert len(plan) < 3 * 4096


def test_packing_round_trips_every_document(spark):
    path = get_vocabulary_path("word_bpe_49k.json")
    texts = [
        *(prose(n, n % 30) for n in range(150)),
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(1, 5000),
    ]
    pieces = packing.tokenize_into_pieces(
        documents(spark, enumerate(texts)), path, 1, capacity=64
    )
    packed = packing.pack(pieces, capacity=64)
    assembled = dict(rows(packing.assemble_sequences(packed), "sequence_id ids"))
    assembled = {
        seq_id: np.frombuffer(ids, "<u4").tolist() for seq_id, ids in assembled.items()
    }
    assert (
        sorted(assembled) == list(range(len(assembled)))
        and max(map(len, assembled.values())) == 64
    )

    restored = [[] for _ in texts]
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += assembled[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(path)
    assert restored == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts
    ]
    assert sum(map(len, assembled.values())) == sum(map(len, restored))


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    columns = ["row", "key", "lot", "count", "before", "first_rank"]
    pieces = make_df(spark, PIECES_SCHEMA, [(1, 0, 5), (None, 0, 5)] * 50)
    packed = packing.pack(
        with_conflicting_columns(pieces, [*columns, "offset"]), capacity=10
    ).collect()
    assert {(row.sequence_id, row.offset) for row in packed} == {
        (n, offset) for n in range(50) for offset in (0, 5)
    }
    assert all(has_own_columns(row, columns) for row in packed)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        packing.pack(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), capacity=10)


def test_empty_input_returns_no_sequences(spark):
    pieces = packing.tokenize_into_pieces(
        documents(spark, []), get_vocabulary_path("word_bpe_49k.json"), 1
    )
    assert rows(packing.pack(pieces)) == []
