import math
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import rows
from tillroll.llm import language_model
from tillroll.llm.lattice import Lattice, Pieces
from tillroll.llm.vocabularies import get_vocabulary_path

TOY_PIECES = Pieces.from_scores(
    {
        b" ": -2,
        b"a": -1,
        b"b": -1.5,
        b" a": -2,
        b"ab": -1.2,
        b"aba": -3,
        b" ab": -2.5,
        "é".encode(): -4,
    }
)
TOY_WORDS = [b"a", b"abab", b"ababa", "béz".encode(), b"bbb"]

GIBBERISH = " ".join(word[::-1] + "q" for word in prose(2).split())
RECORDS = [
    *((n, prose(n)) for n in range(40)),
    *enumerate(
        [*EDGE_CASE_TEXTS, prose(3).upper(), prose(4, 50_000), "x" * 3000], start=40
    ),
    *[(5, prose(5)), (None, "no id"), (-1, prose(99)), (-2, GIBBERISH)],
]


def segmentations(suffix):
    if not suffix:
        yield []
    for piece_id, piece in enumerate(TOY_PIECES.spellings):
        if suffix.startswith(piece):
            yield from (
                [piece_id, *tail] for tail in segmentations(suffix[len(piece) :])
            )


def chance(pieces):
    return math.exp(TOY_PIECES.log_probabilities[pieces].sum())


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [sum(map(chance, segmentations(b" " + word))) for word in TOY_WORDS]
    assert Lattice(TOY_PIECES, TOY_WORDS).log_likelihoods() == pytest.approx(
        np.log(expected)
    )


def test_expected_piece_counts_match_brute_force():
    expected = np.zeros(len(TOY_PIECES.spellings))
    for frequency, word in enumerate(TOY_WORDS, start=1):
        paths = list(segmentations(b" " + word))
        for pieces in paths:
            np.add.at(
                expected, pieces, frequency * chance(pieces) / sum(map(chance, paths))
            )
    assert Lattice(TOY_PIECES, TOY_WORDS).expected_uses(
        np.arange(1, 6)
    ) == pytest.approx(expected)


def test_reads_unigram_scores_as_log_probabilities(tmp_path):
    def serialize_piece(piece, probability, piece_type=1):
        """Serialize one SentencePiece model entry as a protocol buffer."""
        piece_bytes = piece.encode()
        score = struct.pack("<f", math.log(probability))
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            score,
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    probs = {"\u2581": 0.2, "a": 0.3, "\u2581a": 0.5, "b": 1e-12}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 1, piece_type=2)
        + b"".join(map(serialize_piece, probs, probs.values()))
    )
    [likelihood] = np.exp(Lattice(Pieces.read(str(path)), [b"aa"]).log_likelihoods())
    assert likelihood == pytest.approx(0.2 * 0.3 * 0.3 + 0.5 * 0.3)


def test_long_word_does_not_underflow():
    space_logp, letter_logp = TOY_PIECES.log_probabilities[[ord(" "), ord("b")]]
    assert Lattice(TOY_PIECES, [b"b" * 5000]).log_likelihoods() == pytest.approx(
        [space_logp + 5000 * letter_logp]
    )


@pytest.fixture(scope="module")
def fitted(spark):
    docs = with_conflicting_columns(
        documents(spark, RECORDS), ["row", "score", "word", "training"]
    )
    vocabulary_path = get_vocabulary_path("piece_bpe_32k.model")
    return docs, language_model.fit_lattice_model(
        docs, vocabulary_path, col("doc_id") >= 0
    )


@pytest.mark.parametrize("broadcast_words", [0, 100, 10**6])
def test_scores_match_python_reference_for_any_broadcast_size(fitted, broadcast_words):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    train_texts = [
        text for doc_id, text in RECORDS if doc_id is not None and doc_id >= 0
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    eos_prob = (len(train_texts) + 1) / (counts.total() + 2)
    expected = {}
    for doc_id, text in RECORDS:
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        word_logps = (
            Lattice(fitted[1].pieces, tokens[:-1]).log_likelihoods()
            if tokens[:-1]
            else []
        )
        score = (
            sum(word_logps)
            + len(word_logps) * math.log(1 - eos_prob)
            + math.log(eos_prob)
        ) / math.log(10)
        expected[doc_id] = [
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_score,
            score,
        ]

    result = rows(language_model.score_texts(*fitted, broadcast_words))
    assert len(result) == len(RECORDS)
    for doc_id, *metrics in result:
        assert metrics == pytest.approx(expected[doc_id], rel=1e-9)
    assert expected[-1][-1] > expected[-2][-1] / 2


def test_training_improves_held_out_likelihood_and_preserves_vocabulary(fitted):
    original = Pieces.read(get_vocabulary_path("piece_bpe_32k.model"))
    trained = fitted[1].pieces
    words = prose(99, 500).encode().split()
    before, after = (
        Lattice(pieces, words).log_likelihoods().sum() for pieces in (original, trained)
    )
    assert after > 0.7 * before
    assert trained.spellings == original.spellings
    assert np.exp(trained.log_probabilities).sum() == pytest.approx(1)


def test_empty_training_set_falls_back_to_vocabulary_scores(spark):
    empty_df = documents(spark, [])
    model = language_model.fit_lattice_model(
        empty_df, get_vocabulary_path("piece_bpe_32k.model"), lit(True)
    )
    assert rows(language_model.score_texts(empty_df, model)) == []
    held_out_df = documents(spark, [(1, "the house"), (2, "eht esuoh")])
    english_row, reversed_row = (
        language_model.score_texts(held_out_df, model).orderBy("doc_id").collect()
    )
    assert (english_row.n_known, english_row.train_tokens, english_row.base_score) == (
        0,
        0,
        0,
    )
    assert 0 > english_row.score > reversed_row.score
