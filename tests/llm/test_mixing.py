import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_own_columns,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_df, rows
from tillroll.llm import mixing

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic string, tokens long"
)
TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"law": 0.5, "sport": 0.5},
}


@pytest.fixture(scope="module")
def records():
    rng, data = random.Random(1), []
    for n in range(20_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        topic = rng.choices(["law", "sport"], [2 if lang == "de" else 1, 1])[0]
        data.append((n, "text", source, lang, topic, rng.randint(1, 100)))
    return data


@pytest.fixture(scope="module")
def raked(spark, records):
    docs = make_df(spark, SCHEMA, records)
    margins = {
        name: mixing.Margin(col(name), weights) for name, weights in TARGETS.items()
    }
    return docs, margins, mixing.rake(docs, margins, col("tokens"), 0.3)


def test_probabilities_match_iterative_proportional_fitting(records, raked):
    def get_cell_index(cell):
        return tuple(
            list(shares).index(value) for shares, value in zip(TARGETS.values(), cell)
        )

    tokens = np.zeros((3, 2, 2))
    for record in records:
        tokens[get_cell_index(record[2:5])] += record[5]
    fitted = tokens.copy()
    for _ in range(200):
        for axis, shares in enumerate(TARGETS.values()):
            for axis_slice, share in zip(np.moveaxis(fitted, axis, 0), shares.values()):
                axis_slice *= 0.3 * tokens.sum() * share / axis_slice.sum()
    cells = rows(raked[2], "cell probability")
    assert len(cells) == 12
    for cell, probability in cells:
        assert probability == pytest.approx(
            (fitted / tokens)[get_cell_index(cell)], rel=3e-3
        )


def test_sample_matches_target_margins_without_python_udfs(raked):
    sampled_df = mixing.flag_sampled_rows(*raked).where("selected")
    sample = sampled_df.collect()
    total = sum(row.tokens for row in sample)
    for name, shares in TARGETS.items():
        for value, share in shares.items():
            tokens = sum(row.tokens for row in sample if row[name] == value)
            assert tokens / total == pytest.approx(share, abs=0.02)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sampled_df))


def test_sampling_depends_on_seed_but_not_partitioning(raked):
    docs, margins, cells = raked

    def get_sampled_ids(df, seed):
        return set(
            rows(
                mixing.flag_sampled_rows(df, margins, cells, seed).where("selected"),
                "doc_id",
            )
        )

    assert (
        get_sampled_ids(docs, 1)
        == get_sampled_ids(docs.repartition(7), 1)
        != get_sampled_ids(docs, 2)
    )


def test_infeasible_target_caps_probability_at_one_and_warns(spark, caplog):
    token_counts = [
        ("web", 900),
        ("rare", 10),
        ("unlisted", 90),
        ("blank", None),
        ("blank", -5),
    ]
    docs = make_df(spark, "source string, tokens long", token_counts)
    margins = {
        "source": mixing.Margin(col("source"), {"web": 1, "rare": 1, "absent": 5})
    }
    cells = mixing.rake(docs, margins, col("tokens"), 0.36)
    probabilities = dict(rows(cells.where("tokens > 0"), "cell.source probability"))
    assert probabilities == pytest.approx({"web": 0.2, "rare": 1.0, "unlisted": 0.0})
    assert "cannot meet the targets" in caplog.text


def test_mix_handles_edge_cases_preserves_columns_and_samples_duplicates_together(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, "word " * 200_000, *map(str, range(40))]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *((None, t) for t in texts)] * 2)
    )
    margins = {"size": mixing.Margin(length("text") > 1)}
    sample = mixing.mix(docs, margins, mixing.word_count(col("text")), 0.5).collect()
    assert set(Counter((row.doc_id, row.text) for row in sample).values()) == {2}
    assert 20 < sum(row.doc_id is None for row in sample) < 74 and all(
        map(has_own_columns, sample)
    )


def test_keyword_topic_returns_first_matching_topic(spark):
    docs = documents(spark, enumerate(["A GOAL in Court", "goal", "neither one", None]))
    topic = mixing.keyword_topic(
        col("text"), {"law": ["court"], "sport": ["goal"]}, "other"
    )
    actual = rows(docs.orderBy("doc_id").select(topic, mixing.word_count(col("text"))))
    assert actual == [("law", 4), ("sport", 1), ("other", 2), ("other", 0)]


def test_empty_input_returns_empty_mixture(spark):
    margins = {"source": mixing.Margin(col("source"), exponent=0.5)}
    assert (
        rows(mixing.mix(make_df(spark, SCHEMA, []), margins, col("tokens"), 0.5)) == []
    )
