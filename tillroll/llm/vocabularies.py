"""Tokenizers loaded from public vocabulary files, with per-word caching inside Spark tasks."""

import base64
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from tillroll.llm.arrays import sizes_to_offsets
from tillroll.llm.tasks import text_slices
from tillroll.llm.words import Words, find_word_indices, split_words

FOLDER_VARIABLE = "TOKENIZER_DIR"

# GPT-2's pre-tokenization regex; rank files do not include their own pattern.
_RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Probe text for detecting which whitespace and case differences a tokenizer ignores.
_PROBE = " It's  1 2\tOF the\n\n. ,\x0bend\x0c!\r\n" + "".join(
    f"a{char}" for char in string.punctuation
)

_IDS = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 36 * 2**20
_BYTES_PER_CALL = 2**16


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


class VocabularyFile(NamedTuple):
    """A tokenizer file of a few megabytes. It is broadcast, so executors need no copy on disk."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "VocabularyFile":
        """Read a ``.json`` (tokenizers), ``.model`` (SentencePiece) or ``.tiktoken`` file."""
        file = Path(path)
        if file.suffix not in _ENCODERS:
            raise ValueError(f"{file.name} is none of {', '.join(_ENCODERS)}")
        return cls(file.suffix, file.read_bytes())


class Tokens(NamedTuple):
    """Token ids for a batch of texts: text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


class Encoder(ABC):
    """A tokenizer with a size-bounded cache of token ids per word."""

    def __init__(self, special_tokens: Iterable[str] = ()) -> None:
        self._reserved = "|".join(map(re.escape, special_tokens))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text with the underlying library, without adding special tokens."""

    @property
    @abstractmethod
    def is_raw_byte(self) -> np.ndarray:
        """Mask, indexed by id, of the byte-fallback tokens for out-of-vocabulary characters."""

    def encode_texts(self, texts: pa.Array) -> Tokens:
        """Return the same ids as ``encode``, much faster if the tokenizer ignores whitespace."""
        if self._ignores_case_and_parts_punctuation and not self._has_reserved(texts):
            return self.encode_words(split_words(_normalize_texts(texts)))
        if self._ignores_white_space:
            return self.encode_words(split_words(texts))
        ids = self._encode_all(texts)
        return Tokens(
            ids.flatten().to_numpy(), sizes_to_offsets(ids.value_lengths().to_numpy())
        )

    def encode_words(self, words: Words) -> Tokens:
        """Encode each text word by word, reusing cached token ids."""
        distinct_words = words.distinct.cast(pa.string())
        cache_indices = find_word_indices(self._words, distinct_words)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        all_ids = pa.concat_arrays([self._ids, self._encode_all(new_words)])
        ids = all_ids.take(cache_indices)
        if self._words.nbytes + all_ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = distinct_words, ids
        else:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), all_ids
        token_counts = words.total(ids.value_lengths().to_numpy())
        return Tokens(
            ids.take(words.codes).flatten().to_numpy(), sizes_to_offsets(token_counts)
        )

    @cached_property
    def _ignores_white_space(self) -> bool:
        return self._encodes_like_probe(_PROBE.split())

    @cached_property
    def _ignores_case_and_parts_punctuation(self) -> bool:
        return self._encodes_like_probe(
            _normalize_texts(pa.scalar(_PROBE)).as_py().split()
        )

    def _has_reserved(self, texts: pa.Array) -> bool:
        """Check the texts for special tokens, which are sensitive to case and punctuation."""
        return bool(
            self._reserved
            and pc.any(pc.match_substring_regex(texts, self._reserved)).as_py()
        )

    def _encodes_like_probe(self, words: list[str]) -> bool:
        probe_ids, *ids_per_word = self.encode([_PROBE, *words])
        return probe_ids == [token_id for ids in ids_per_word for token_id in ids]

    def _encode_all(self, texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(self.encode(texts[batch_slice].to_pylist()), _IDS)
            for batch_slice in text_slices(texts, _BYTES_PER_CALL)
        ]
        return pa.chunked_array(chunks, _IDS).combine_chunks()


def _normalize_texts(texts: pa.Array | pa.Scalar) -> pa.Array | pa.Scalar:
    """Lowercase A-Z and separate punctuation from a preceding letter: "The," becomes "the ,"."""
    return pc.replace_substring_regex(
        pc.ascii_lower(texts), "([a-z])([[:punct:]])", r"\1 \2"
    )


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        super().__init__(token.content for token in special_tokens)

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def is_raw_byte(self) -> np.ndarray:
        ids = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        return np.array(
            ["\ufffd" in piece for piece in self._tokenizer.decode_batch(ids)]
        )


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    @cached_property
    def is_raw_byte(self) -> np.ndarray:
        ids = list(range(self._model.get_piece_size()))
        return np.array(self._model.is_byte(ids)) | np.array(
            self._model.is_unknown(ids)
        )


class _RankFileEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        super().__init__()
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._encoding.encode_ordinary, texts))

    @cached_property
    def is_raw_byte(self) -> np.ndarray:
        pieces = (
            self._encoding.decode([token_id])
            for token_id in range(self._encoding.n_vocab)
        )
        return np.array(["\ufffd" in piece for piece in pieces])


_ENCODERS = {
    ".json": _JsonEncoder,
    ".model": _SentencePieceEncoder,
    ".tiktoken": _RankFileEncoder,
}


@lru_cache(maxsize=2)
def encoder_for(file: VocabularyFile) -> Encoder:
    """Return the file's encoder. A Python worker reuses it and its word cache across tasks."""
    return _ENCODERS[file.suffix](file.content)
