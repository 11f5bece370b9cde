"""Toxicity classifier tests. Made-up words stand in for toxic terms."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_own_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows
from tillroll.llm import toxicity

INSULTS = ["blargh", "snorf", "wumpus", "zeeble"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    words = prose(seed, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_toxic_text(n) if n % 5 == 0 else prose(n, 80) for n in range(400)]
    near_duplicates = [
        f"{make_toxic_text(0)} innocent bystanders {n}" for n in range(100)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(500)]
    labels += [(None, 1), (500, None), (501, 0), (0, 0), (1, 0), (9999, 1)]
    docs = documents(spark, enumerate([*texts, *near_duplicates, *EDGE_CASE_TEXTS]))
    return toxicity.fit_toxicity(
        with_conflicting_columns(docs, ["toxic"]), make_df(spark, LABELS_SCHEMA, labels)
    )


def brute_force_maximal_segments(scores, offset=0):
    """Find the shortest maximum-sum segment, then recurse on the scores to its left and right."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    total, _, start, end = max(
        ((sum(scores[s:e]), s - e, s, e) for s, e in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    segment = (offset + start, offset + end, total)
    return [
        *brute_force_maximal_segments(scores[:start], offset),
        segment,
        *brute_force_maximal_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert toxicity.find_maximal_segments(
        np.array(scores, float)
    ) == brute_force_maximal_segments(scores)


def test_unseen_documents_are_classified_correctly(spark, model):
    unseen = [
        (n, make_toxic_text(n) if n % 2 else prose(n, n - 900))
        for n in range(1000, 1200)
    ]
    scores = rows(
        toxicity.score_toxicity(documents(spark, unseen), model), "doc_id score"
    )
    assert all((score >= toxicity.THRESHOLD) == n % 2 for n, score in scores)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Blargh, you snorf! Wumpus"
    second = "ZEEBLE blargh (snorf"
    text = f"é😀 {prose(1, 50_000)} {first} {prose(2, 50_000)} {second})"
    scored = toxicity.score_toxicity(
        documents(spark, [(1, text), (2, prose(3, 100_000))]), model
    )
    toxic, clean = scored.orderBy("doc_id").collect()
    assert [text[passage.start : passage.end] for passage in toxic.passages] == [
        first,
        second,
    ]
    assert all(passage.e_value < 0.01 for passage in toxic.passages)
    assert clean.score < 0.1 and toxic.score > 0.9


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    assert set(model.lexicon.words.to_pylist()) == set(INSULTS)


def test_learns_rare_toxic_inflections_from_shared_stem(spark):
    def make_inflected_text(seed):
        inflections = [f"grümp{seed:03}{suffix}" for suffix in "aeo"]
        return " ".join([prose(seed, 40), *inflections, prose(-seed, 40)])

    texts = [make_inflected_text(n) if n % 5 == 0 else prose(n, 80) for n in range(500)]
    docs = documents(spark, enumerate(texts))
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)])
    model = toxicity.fit_toxicity(docs, labels)
    assert not any(word.startswith("grümp") for word in model.lexicon.words.to_pylist())
    clean_ids = rows(toxicity.drop_toxic(docs, model), "doc_id")
    assert sorted(clean_ids) == [(n,) for n in range(500) if n % 5]


def test_benign_words_sharing_a_prefix_with_toxic_terms_are_not_flagged(spark, model):
    docs = documents(spark, [(1, f"{prose(1)} snore blare wumpled zeebra")])
    assert rows(toxicity.score_toxicity(docs, model), "passages") == [([],)]


def test_edge_case_and_duplicate_rows_get_same_low_score(spark, model):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    scored = rows(toxicity.score_toxicity(docs, model), "score passages")
    assert (
        scored == [(scored[0][0], [])] * len(EDGE_CASE_TEXTS) * 2
        and 0 < scored[0][0] < 0.1
    )


def test_drop_toxic_preserves_columns_with_conflicting_names(spark, model):
    columns = ["row", "score", "passages"]
    docs = with_conflicting_columns(
        documents(spark, [(1, make_toxic_text(1)), (2, None)]), columns
    )
    [clean_row] = toxicity.drop_toxic(docs, model).collect()
    assert clean_row.doc_id == 2 and has_own_columns(clean_row, columns)


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    model = toxicity.fit_toxicity(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert rows(toxicity.score_toxicity(empty_df, model)) == []
    assert (
        toxicity.drop_toxic(documents(spark, [(1, make_toxic_text(1))]), model).count()
        == 1
    )
