"""Tests for the tokenizer fertility filter. All junk and garbled text is synthetic."""

import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_own_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows
from tillroll.llm import fertility
from tillroll.llm.vocabularies import get_vocabulary_path
from tillroll.llm.words import WORD_PATTERN
from tillroll.sources.scratch import materialize

SCHEMA = "name string, text string, lang string"
TO_CYRILLIC = str.maketrans("adeghiklmnoprstuv", "адегхиклмнопрстув")


@pytest.fixture(scope="module")
def vocabularies():
    return [
        get_vocabulary_path("piece_bpe_32k.model"),
        get_vocabulary_path("byte_bpe_multi_50k.tiktoken"),
    ]


def plain_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_word_statistics_match_python_reference(spark, vocabularies):
    rng = random.Random(1)
    parts = ["a", "A", "b#", "<é>", " ", " ", " ", "\n", "\n", "\r", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(80)]
    half_repeated = " ".join([*map(str, range(15))] * 2 + [*map(str, range(100, 130))])
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        half_repeated,
        prose(1, 100_000),
    ]
    metrics_df = fertility.measure_texts(
        documents(spark, enumerate(texts)), vocabularies
    )
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    assert rows(metrics_df.orderBy("doc_id"), columns) == [
        plain_counts(t or "") for t in texts
    ]


def test_fertility_metrics_match_sentencepiece(spark, vocabularies):
    text = "the cat and the ꙮ dog and the unpronounceable bird"
    model = sentencepiece.SentencePieceProcessor(model_file=vocabularies[0])
    ids = model.encode(text)
    token_probs = [count / len(ids) for count in Counter(ids).values()]
    metrics = fertility.measure_texts(
        documents(spark, [(1, text)]), vocabularies[:1]
    ).first()
    assert metrics.fertility == pytest.approx(
        {
            "piece_bpe_32k.chars_per_token": len(text.replace(" ", "")) / len(ids),
            "piece_bpe_32k.byte_fallback_share": 3 / len(ids),
            "piece_bpe_32k.token_entropy": -sum(
                p * math.log(p, len(ids)) for p in token_probs
            ),
        }
    )


def fit_and_apply_bands(docs, vocabularies):
    metrics_df = materialize(fertility.measure_texts(docs, vocabularies), "measured")
    return fertility.apply_bands(
        metrics_df, materialize(fertility.fit_bands(metrics_df), "bands")
    )


def test_applies_bands_per_language_or_script(spark, vocabularies):
    def make_high_fertility_text(seed):
        return re.sub("[ai]", "qx", prose(seed, 200))

    words = prose(0, 200).split()
    records = [("clean", prose(n, 60 + 9 * n), "en") for n in range(60)]
    records += [
        ("costly language", make_high_fertility_text(n), "xx") for n in range(30)
    ]
    records += [
        ("other script", prose(n, 200).translate(TO_CYRILLIC), "en") for n in range(35)
    ]
    records += [
        *[("no language", prose(1, 200), None)] * 2,
        ("no bands", " ".join(chr(0x4E00 + n) for n in range(100)), "zh"),
        ("junk: costly for its language", make_high_fertility_text(1), "en"),
        ("junk: list", " | ".join(words), "en"),
        ("junk: symbols in a rare language", "#$% ".join(words), "zz"),
        ("junk: garbled", "ꙮ ".join(words), None),
        *(("junk: too short", text, "en") for text in EDGE_CASE_TEXTS),
    ]
    extra_cols = ["row", "bands", "key", "value", "count"]
    result = fit_and_apply_bands(
        with_conflicting_columns(make_df(spark, SCHEMA, records), extra_cols),
        vocabularies,
    ).collect()
    assert len(result) == len(records) and all(
        has_own_columns(row, extra_cols) for row in result
    )
    assert [row.name for row in result if row.kept == row.name.startswith("junk")] == []
    rows_by_name = {row.name: row for row in result}
    assert (
        "piece_bpe_32k.byte_fallback_share" in rows_by_name["junk: garbled"].out_of_band
    )
    assert (rows_by_name["other script"].script, rows_by_name["no bands"].script) == (
        "Cyrillic",
        "Han",
    )


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert rows(fit_and_apply_bands(make_df(spark, SCHEMA, []), vocabularies)) == []
