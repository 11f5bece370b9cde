import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import brute_force_components, prose
from tillroll.llm import vocabularies
from tillroll.llm.arrays import label_components
from tillroll.llm.tasks import slice_by_size
from tillroll.llm.words import WORD_PATTERN, shingle_hashes, split_words

fast_settings = settings(deadline=None, database=None, max_examples=60)
TEXTS = st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aB's1.é́Σ中", max_size=30), max_size=6)


@fast_settings
@given(TEXTS)
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(["not this", *texts], pa.string())[1:])
    decoded = words.distinct.take(words.codes).to_pylist()
    actual = [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [re.findall(WORD_PATTERN, text) for text in texts]


def test_shingles_span_block_boundaries_in_long_text():
    words = prose(1, 120_000).encode().split()
    blocks = list(shingle_hashes(b"\n ".join(words), 3))
    expected = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)
    ]
    assert len(blocks) > 1 and np.concatenate(blocks).tolist() == expected


def test_slice_by_size_assigns_each_item_to_exactly_one_slice():
    assert list(slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_label_components_matches_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert label_components(20, left, right).tolist() == [
        *brute_force_components(range(20), edges).values()
    ]


def load_encoder(name):
    return vocabularies.encoder_for(
        vocabularies.VocabularyFile.read(vocabularies.get_vocabulary_path(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "word_bpe_49k.json",
        "byte_bpe_50k.json",
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
    ],
)
@fast_settings
@given(texts=TEXTS)
def test_word_cache_does_not_change_token_ids(name, texts):
    tokens = load_encoder(name).encode_texts(pa.array(texts, pa.string()))
    actual = [
        tokens.ids[start:end].tolist()
        for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]
    assert actual == (load_encoder(name).encode(texts) if texts else [])


def test_encoding_stays_correct_when_full_cache_resets(monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 500)
    encoder = load_encoder("word_bpe_49k.json")
    for text in map(prose, range(4)):
        assert (
            encoder.encode_texts(pa.array([text])).ids.tolist()
            == encoder.encode([text])[0]
        )


@pytest.mark.parametrize(
    "text", ["the end<|endoftext|>, again", "THE END<|ENDOFTEXT|>, IT'S"]
)
def test_encoding_of_literal_special_tokens_matches_tokenizer(text):
    encoder = load_encoder("word_bpe_49k.json")
    assert (
        encoder.encode_texts(pa.array([text])).ids.tolist() == encoder.encode([text])[0]
    )
