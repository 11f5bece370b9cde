"""Score texts with a subword unigram language model, marginalising over all segmentations.

The piece vocabulary comes from an existing SentencePiece file and stays fixed. Its scores are the
prior for the piece probabilities, which expectation maximisation (EM) fits to the training texts.

Pieces never span whitespace, so a text's probability is the product over its words and one
end-of-sequence (EOS) token, and each distinct word's lattice is evaluated only once. The most
frequent words are broadcast, which scores nearly all tokens without a shuffle. The remaining words
are joined, and that join has no hot keys.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from tillroll.llm.arrays import sizes_to_offsets, make_struct_array
from tillroll.llm.lattice import Lattice, Pieces
from tillroll.llm.tasks import (
    map_batches,
    map_texts,
    make_text_udf,
    text_or_empty,
    text_slices,
)
from tillroll.llm.words import Words, find_word_indices, split_words
from tillroll.plans.lookup import join_dimension
from tillroll.sources.scratch import materialize

# A lattice uses a few hundred bytes of memory per input byte.
_LATTICE_BYTES = 2**18
_MAX_BROADCAST_WORD_LENGTH = 64
_BINS_PER_DOUBLING = 16

# Spark types of the per-word terms that are summed for each text.
_SCORE_TERM_TYPES = {"n_known": "long", "log_counts": "double", "score": "double"}


class LatticeModel(NamedTuple):
    """Piece probabilities, plus corpus (``uses``) and training (``training_uses``) counts per ``word``."""

    pieces: Pieces
    words: DataFrame
    training_texts: int
    training_words: int
    distinct_training_words: int


def fit_lattice_model(
    docs: DataFrame,
    vocab_path: str,
    training: Column,
    iterations: int = 2,
    prior_tokens: float = 10_000.0,
) -> LatticeModel:
    """Fit the model on all ``docs`` where ``training`` is true, treating null as false.

    The file's probabilities contribute ``prior_tokens`` pseudo-counts, so unseen pieces keep a
    non-zero probability. With zero ``iterations`` or no training text, they are used unchanged.
    """
    training = training.eqNullSafe(True)
    texts = docs.select(text_or_empty().alias("text"), training.alias("training"))
    partial_counts = map_texts(
        texts, _count_words, "word string, uses long, training_uses long"
    )
    aggregates = [F.sum(name).alias(name) for name in ("uses", "training_uses")]
    word_counts = materialize(partial_counts.groupBy("word").agg(*aggregates), "words")
    training_counts = word_counts.filter(col("training_uses") > 0).select(
        "word", "training_uses"
    )
    n_words, n_distinct = (
        training_counts.agg(F.sum("training_uses"), F.count("*")).fillna(0).first()
    )

    pieces = Pieces.read(vocab_path)
    prior_counts = prior_tokens * np.exp(pieces.log_probabilities)
    for _ in range(iterations):
        piece_counts = prior_counts + _expected_piece_counts(training_counts, pieces)
        pieces = pieces._replace(
            log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    return LatticeModel(
        pieces, word_counts, docs.filter(training).count(), n_words, n_distinct
    )


def score_texts(
    docs: DataFrame, model: LatticeModel, broadcast_words: int = 500_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the text's log10 probability) and a baseline score.

    A text's tokens are its ASCII-lowercased words plus one EOS token. ``n_known`` counts how many of
    its ``n_tokens`` occur in the training data, whose size is ``train_tokens``. ``base_score`` is
    the log10 probability under a word unigram model with add-one smoothing.

    Null or blank text is scored as a single EOS token, and long text is never truncated. Duplicate
    rows and rows with a null id are scored independently, empty input returns no rows, and extra
    columns are ignored. ``broadcast_words`` affects the query plan but not the results.
    """
    spark = docs.sparkSession
    broadcast_pieces = spark.sparkContext.broadcast(model.pieces)
    frequent_words = _with_score_terms(
        _select_frequent_words(model.words, broadcast_words), broadcast_pieces
    )
    frequent_words = spark.sparkContext.broadcast(
        frequent_words.toArrow().combine_chunks()
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_TERM_TYPES.items())
    schema += ", n_words long, rare array<string>"
    sum_terms_udf = make_text_udf(
        spark, lambda texts: _add_up(texts, frequent_words.value), schema
    )
    partial_sums = docs.select(
        "doc_id", sum_terms_udf(text_or_empty()).alias("sums")
    ).select("doc_id", "sums.*")
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id()), "sums"
    )

    rare_occurrences = partial_sums.select("row", explode("rare").alias("word"))
    rare_words = (
        rare_occurrences.select("word")
        .distinct()
        .join(model.words, "word", "left")
        .fillna(0)
    )
    rare_sums = join_dimension(
        rare_occurrences, _with_score_terms(rare_words, broadcast_pieces), ["word"]
    ).groupBy("row")
    rare_sums = rare_sums.agg(
        struct(*(F.sum(name).alias(name) for name in _SCORE_TERM_TYPES)).alias("rest")
    )
    n_known, log_counts, score = (
        col(name) + coalesce(col("rest")[name], lit(0)) for name in _SCORE_TERM_TYPES
    )

    n_eos = model.training_texts
    n_words = col("n_words")
    train_tokens = model.training_words + n_eos
    vocab_size = model.distinct_training_words + min(n_eos, 1)
    base_score = (
        log_counts
        + math.log10(n_eos + 1)
        - (n_words + 1) * math.log10(train_tokens + vocab_size + 1)
    )
    eos_prob = (n_eos + 1) / (train_tokens + 2)
    return (
        partial_sums.drop("rare")
        .join(rare_sums, "row", "left")
        .select(
            "doc_id",
            (n_words + 1).alias("n_tokens"),
            (n_known + min(n_eos, 1)).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (score + n_words * math.log10(1 - eos_prob) + math.log10(eos_prob)).alias(
                "score"
            ),
        )
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _build_lattice(pieces: Pieces, words: pa.Array) -> Lattice:
    return Lattice(pieces, words.cast(pa.large_binary()).to_pylist())


def _count_words(texts: pa.Array, training: pa.Array) -> list:
    words = _tokenize(texts)
    is_training = np.repeat(
        training.to_numpy(zero_copy_only=False), np.diff(words.bounds)
    )
    count_codes = partial(np.bincount, minlength=len(words.distinct))
    return [
        words.distinct,
        count_codes(words.codes),
        count_codes(words.codes[is_training]),
    ]


def _expected_piece_counts(word_counts: DataFrame, pieces: Pieces) -> np.ndarray:
    broadcast_pieces = word_counts.sparkSession.sparkContext.broadcast(pieces)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros_like(broadcast_pieces.value.log_probabilities)
        for batch in batches:
            for row_slice in text_slices(batch.column(0), _LATTICE_BYTES):
                words, frequencies = batch[row_slice].columns
                counts += _build_lattice(broadcast_pieces.value, words).expected_uses(
                    frequencies.to_numpy()
                )
        yield [np.flatnonzero(counts), counts[counts != 0]]

    totals = (
        map_batches(word_counts, count_partition, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, piece_counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(piece_ids, piece_counts, len(pieces.log_probabilities))


def _select_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short words, using a log-scale frequency histogram."""
    short_words = word_counts.filter(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequency_bin = floor(_BINS_PER_DOUBLING * log2("uses"))
    for bin_id, count in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return short_words.filter(frequency_bin > bin_id)
    return short_words


def _with_score_terms(word_counts: DataFrame, broadcast_pieces: Broadcast) -> DataFrame:
    def log10_likelihoods(words: pa.Array) -> pa.Array:
        return pa.array(
            _build_lattice(broadcast_pieces.value, words).log_likelihoods()
            / math.log(10)
        )

    score_udf = make_text_udf(
        word_counts.sparkSession, log10_likelihoods, "double", _LATTICE_BYTES
    )
    return word_counts.select(
        "word",
        (col("training_uses") > 0).cast("long").alias("n_known"),
        log10(col("training_uses") + 1).alias("log_counts"),
        score_udf("word").alias("score"),
    )


def _add_up(texts: pa.Array, frequent_words: pa.Table) -> pa.Array:
    """Sum the score terms of each text's frequent words, and list its remaining (rare) words."""
    words = _tokenize(texts)
    indices = find_word_indices(frequent_words["word"], words.distinct)
    term_sums = {
        name: words.total(np.append(frequent_words[name], 0)[indices])
        for name in _SCORE_TERM_TYPES
    }
    is_rare = indices < 0
    rare_words = pa.LargeListArray.from_arrays(
        sizes_to_offsets(words.total(is_rare)),
        words.distinct.take(words.codes[is_rare[words.codes]]),
    )
    return make_struct_array(
        **term_sums, n_words=np.diff(words.bounds), rare=rare_words
    )
