"""Subword segmentation lattices, evaluated with the forward-backward algorithm in log space.

The recurrences are vectorised across words and advance one byte position per step.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece

from tillroll.llm.arrays import sizes_to_offsets, parent_indices

# This byte never occurs in UTF-8, so no piece can span a word boundary.
_WORD_SEPARATOR = b"\xff"
_WORD_START = b" "
_BYTE_VALUES = 256


class Pieces(NamedTuple):
    """A vocabulary stored as a byte trie. Pieces 0-255 are single bytes, so any word can be encoded.

    ``steps[n]`` is the transition into node ``n + 1``, encoded as ``256 * parent + byte``.
    ``ends[n]`` is the id of the piece that ends at that node, or -1 if there is none.
    """

    spellings: list[bytes]
    log_probabilities: np.ndarray
    steps: pd.Index
    ends: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "Pieces":
        """Build a vocabulary, normalising log scores to log probabilities.

        A space marks the start of a word. Single bytes missing from ``scores`` get the minimum score.
        """
        scores = dict.fromkeys(_single_bytes(), min(scores.values())) | scores
        transitions: dict[int, int] = {}
        terminal_indices = []
        for piece in scores:
            node = 0
            for byte in piece:
                node = transitions.setdefault(
                    node * _BYTE_VALUES + byte, len(transitions) + 1
                )
            terminal_indices.append(node - 1)
        piece_ids = np.full(len(transitions), -1, np.int32)
        piece_ids[terminal_indices] = np.arange(len(scores))
        log_scores = np.array(list(scores.values()))
        return cls(
            list(scores),
            log_scores - np.logaddexp.reduce(log_scores),
            pd.Index(transitions),
            piece_ids,
        )

    @classmethod
    def read(cls, path: str) -> "Pieces":
        """Load the pieces of a SentencePiece model that can occur within a word.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        scores = {}
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace("\u2581", " ").encode()
            is_special = (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
            if not is_special and _WORD_START not in piece[1:]:
                scores[piece] = model.get_score(piece_id)
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = dict(zip(ranked, -np.log(np.arange(1, len(ranked) + 1))))
        return cls.from_scores(scores)


class Lattice:
    """A lattice over a batch of words, with each piece match as an arc between two byte positions."""

    def __init__(self, pieces: Pieces, words: list[bytes]) -> None:
        word_bytes = np.frombuffer(
            b"".join(_WORD_START + word + _WORD_SEPARATOR for word in words), np.uint8
        )
        offsets = sizes_to_offsets([len(word) + 2 for word in words])
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._word = parent_indices(offsets)
        self._starts, self._ends, self._pieces = map(
            np.concatenate, zip(*_iter_arcs(pieces, word_bytes))
        )
        self._weights = pieces.log_probabilities[self._pieces]
        self._piece_count = len(pieces.log_probabilities)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's total probability over all its segmentations."""
        return self._sweep(self._firsts, self._starts, self._ends)[self._lasts]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability."""
        forward = self._sweep(self._firsts, self._starts, self._ends)
        backward = self._sweep(self._lasts, self._ends, self._starts)
        word_ids = self._word[self._starts]
        arc_log_probs = forward[self._starts] + self._weights + backward[self._ends]
        arc_counts = word_counts[word_ids] * np.exp(
            arc_log_probs - forward[self._lasts][word_ids]
        )
        return np.bincount(self._pieces, arc_counts, self._piece_count)

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-sum-exp of the weights of all paths to each position from its word's origin."""
        depths = np.abs(targets - origins[self._word[targets]])
        order = np.argsort(depths * len(self._word) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        group_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        depth_offsets = np.flatnonzero(
            np.diff(depths[order[group_offsets[:-1]]], prepend=-1, append=-1)
        )
        log_probs = np.zeros(len(self._word))
        for start, stop in pairwise(depth_offsets.tolist()):
            arcs = slice(group_offsets[start], group_offsets[stop])
            group_starts = group_offsets[start:stop]
            incoming = log_probs[sources[arcs]] + weights[arcs]
            log_probs[targets[group_starts]] = np.logaddexp.reduceat(
                incoming, group_starts - arcs.start
            )
        return log_probs


def _single_bytes() -> Iterator[bytes]:
    return (bytes([value]) for value in range(_BYTE_VALUES))


def _iter_arcs(
    pieces: Pieces, word_bytes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Walk the trie from all positions at once, yielding (starts, ends, piece ids) for each length."""
    starts = np.flatnonzero(word_bytes != _WORD_SEPARATOR[0])
    nodes = np.zeros(len(starts), np.int64)
    for length in count(1):
        transition_ids = pieces.steps.get_indexer(
            nodes * _BYTE_VALUES + word_bytes[starts + length - 1]
        )
        starts = starts[transition_ids >= 0]
        nodes = transition_ids[transition_ids >= 0] + 1
        piece_ids = pieces.ends[nodes - 1]
        yield starts[piece_ids >= 0], starts[piece_ids >= 0] + length, piece_ids[
            piece_ids >= 0
        ]
        if not len(starts):
            return
