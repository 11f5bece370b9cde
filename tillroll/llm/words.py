"""Dictionary-encode the words of texts so that expensive work runs once per distinct word."""

import re
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tillroll.llm.arrays import sizes_to_offsets, sums

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
SHINGLE_SEED = 42

_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one value per distinct word, over the words of each text."""
        return sums(word_values[self.codes], self.bounds)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on runs of the given ASCII separators. Texts must not be null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = separators[:1].join([b"", *encoded, b""])
    is_word_byte = bytes(byte not in separators for byte in range(256))
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(joined.translate(is_word_byte), bool))
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    words = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, separators)),
    ).dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_starts)
    )


def find_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index in ``vocabulary`` of each of the distinct ``words``, or -1 if absent.

    The hash table is built from ``words`` because the vocabulary is often ten times larger.
    """
    matches = (
        pc.index_in(vocabulary, value_set=words.cast(vocabulary.type))
        .fill_null(-1)
        .to_numpy()
    )
    indices = np.full(len(words), -1)
    hits = np.flatnonzero(matches >= 0)
    indices[matches[hits]] = hits
    return indices


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Yield bounded batches of XXH64 hashes of ASCII-lowercased ``width``-word shingles.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    words: list[bytes] = []
    too_short = True
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if (count := len(words) - width + 1) > 0:
            shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", count
            )
            words, too_short = words[count:], False
    if too_short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), SHINGLE_SEED)], "<u8")
