"""Toxicity scoring based on the maximal scoring segments of a text.

Each word is scored by its log-odds in toxic versus clean documents, smoothed with a Dirichlet prior
(Monroe et al., 2008). Neutral words score slightly below zero, so a toxic passage is a contiguous
segment with a high sum, and one linear scan finds all such segments (Ruzzo and Tompa, 1999). Long
clean texts contain some by chance. The extreme-value distribution of segment scores (Karlin and
Altschul, 1990) gives the expected number, and only segments beyond that expectation count as
evidence. A toxic passage is therefore not diluted by the surrounding text.

Words too rare to score reliably fall back to the score of their stem, so the inflected forms of a
toxic word are learned together.

Scoring is a single pass with no shuffle, and the text is the only input feature.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.arrays import parent_indices, make_struct_array
from tillroll.llm.frames import deterministic_sample
from tillroll.llm.tasks import map_texts, make_text_udf, text_or_empty
from tillroll.llm.words import (
    WHITE_SPACE,
    Words,
    find_word_indices,
    shingle_hashes,
    split_words,
)
from tillroll.sources.scratch import materialize

THRESHOLD = 0.7

# Segments above this score, in nats, form the tail used to fit the extreme-value distribution.
TAIL_START = 2.0

# Minimum G statistic and absolute log-odds for a word or stem to get its own score.
_MIN_G_STATISTIC = 15.0
_MIN_LOG_ODDS = 1.0
# Minimum relative frequency in either class, which caps words and stems at two million each.
_MIN_SHARE = 1e-6

# Stemming is language-agnostic: a stem is a word with its last few characters removed.
_MAX_SUFFIX_LENGTH = 4
_MIN_STEM_LENGTH = 3

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_TOKEN_PATTERN = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")

# A text's role in lexicon training: clean example, toxic example, or not in the training set.
_CLEAN, _TOXIC, _UNSEEN = range(3)

_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)


class Lexicon(NamedTuple):
    """Scores for informative words and stems, plus a default (``ordinary``) for all other words.

    Score matrices have one row per role, NaN where a term is uninformative, and a trailing NaN
    column for unknown terms. Training texts get leave-one-out scores, so calibration reflects the
    errors expected on unseen texts.
    """

    words: pa.Array
    word_scores: np.ndarray
    stems: pa.Array
    stem_scores: np.ndarray
    ordinary: float

    def scores(self, distinct_words: pa.Array) -> np.ndarray:
        """Return scores by role and word, falling back to the word's most toxic stem.

        Fallback scores are never lower than ``ordinary``.
        """
        exact_scores = self.word_scores[
            :, find_word_indices(self.words, distinct_words)
        ]
        stem_indices = pc.index_in(
            _generate_stems(distinct_words),
            value_set=self.stems.cast(distinct_words.type),
        )
        stem_indices = (
            stem_indices.fill_null(-1).to_numpy().reshape(_MAX_SUFFIX_LENGTH, -1)
        )
        fallback_scores = np.fmax.reduce(
            self.stem_scores[:, stem_indices], axis=1, initial=self.ordinary
        )
        return np.where(np.isnan(exact_scores), fallback_scores, exact_scores)


class NullDistribution(NamedTuple):
    """Distribution of segment scores in clean text.

    The expected number of segments per word above ``TAIL_START + x`` is ``rate * exp(-decay * x)``.
    """

    rate: float
    decay: float

    def surprise(self, scan: Column, segment: Column) -> Column:
        """Return the segment's negative log E-value for a clean text of the same length."""
        return self.decay * (segment.log_odds - TAIL_START) - log(
            self.rate * scan.n_words
        )

    def significant(self, scan: Column) -> Column:
        """Return the segments expected less than once by chance (E-value below 1)."""
        return F.filter(scan.segments, lambda segment: self.surprise(scan, segment) > 0)

    def evidence(self, scan: Column) -> Column:
        """Return the square root of the total ``surprise`` of the significant segments.

        For clean text, the distribution of this statistic is independent of text length.
        """
        neg_log_e_values = transform(
            self.significant(scan), lambda segment: self.surprise(scan, segment)
        )
        return sqrt(aggregate(neg_log_e_values, lit(0.0), lambda acc, x: acc + x))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 500_000,
    prior_strength: float = 2.0,
) -> ToxicityModel:
    """Fit a model on the ``docs`` (doc_id, text) that appear in ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_labels`` labels are used, sampled by hash. This limit lets them be broadcast, so
    the corpus is read once and not shuffled. ``prior_strength`` is the Dirichlet pseudocount per
    word, divided between the classes in proportion to their size.

    Null ids and null labels are ignored. An id with conflicting labels is treated as toxic. Exact
    and near duplicates count once. If either class has no examples, the model classifies nothing
    as toxic.
    """
    examples = _sample_training_examples(docs, labels, max_labels)
    lexicon = _fit_lexicon(examples, prior_strength)
    scan = _build_scan_column(docs.sparkSession, lexicon, col("toxic"))
    scans = materialize(examples.select("toxic", scan.alias("scan")), "scans")
    null_dist = _fit_null_distribution(scans.filter(col("toxic") == _CLEAN))
    evidence = null_dist.evidence(col("scan")).alias("evidence")
    return ToxicityModel(
        lexicon, null_dist, *_fit_calibration_curve(scans.select("toxic", evidence))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

    Each passage has ``start`` and ``end`` (0-based code point offsets, end exclusive), ``log_odds``
    and ``e_value``, the expected number of passages scoring at least as high in a clean text of
    the same length.

    Rows are scored independently and without truncation, including duplicates and rows with null
    ids. Empty input returns no rows. Null or empty texts get no passages and the minimum score.
    Ties between segments with equal sums go to the shorter one. Existing ``score`` and ``passages``
    columns are overwritten and all others are preserved.
    """
    scanned = docs.withColumn(
        "passages", _build_scan_column(docs.sparkSession, model.lexicon, lit(_UNSEEN))
    )
    scan = scanned["passages"]
    logit = model.intercept + model.slope * model.chance.evidence(scan)
    passages = transform(
        model.chance.significant(scan),
        lambda segment: segment.withField(
            "e_value", exp(-model.chance.surprise(scan, segment))
        ),
    )
    return scanned.withColumns({"score": 1 / (1 + exp(-logit)), "passages": passages})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


class _Segment(NamedTuple):
    start: int
    end: int
    low: float
    high: float
    previous_lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, sum) for each maximal scoring segment, in linear time (Ruzzo-Tompa)."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    segments: list[_Segment] = []
    for start, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, prev_index = start + 1, len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index].low >= low:
                prev_index = segments[prev_index].previous_lower
            if prev_index < 0 or segments[prev_index].high >= high:
                break
            prev_segment = segments[prev_index]
            del segments[prev_index:]
            start = prev_segment.start
            low = prev_segment.low
            prev_index = prev_segment.previous_lower
        segments.append(_Segment(start, end, low, high, prev_index))
    return [
        (segment.start, segment.end, segment.high - segment.low) for segment in segments
    ]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample training rows (``text``, ``toxic``), deduplicated by MinHash within each class.

    Otherwise, a heavily duplicated toxic page would make all of its words look toxic.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    valid_labels = valid_labels.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    sample = (
        deterministic_sample(valid_labels, "doc_id", max_labels)
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    minhash_udf = make_text_udf(docs.sparkSession, _min_shingle_hashes, "long")
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.withColumns(
        {"family": minhash_udf("text"), "row": monotonically_increasing_id()}
    )
    texts = materialize(texts, "examples")
    canonical_rows = texts.groupBy("family", "toxic").agg(
        min_by("row", "doc_id").alias("row")
    )
    return texts.join(broadcast(canonical_rows), "row", "semi").select("text", "toxic")


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        min((int(hashes.min()) >> 1 for hashes in shingle_hashes(text, 5)), default=0)
        for text in texts.cast(pa.large_binary()).to_pylist()
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), _SEPARATORS)


def _generate_stems(words: pa.Array) -> pa.Array:
    """Return all words with their last character removed, then their last two, and so on."""
    suffix_lengths = range(1, _MAX_SUFFIX_LENGTH + 1)
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(words, 0, -n) for n in suffix_lengths]
    )


def _count_words(texts: pa.Array, toxic: pa.Array) -> list:
    words = _tokenize(texts)
    return _count_document_frequencies(
        words.distinct, words.codes, parent_indices(words.bounds), toxic
    )


def _count_stems(lexicon_words: pa.Array, texts: pa.Array, toxic: pa.Array) -> list:
    """Count stem document frequencies using only words that have no score of their own.

    This keeps a known toxic word from inflating the scores of other words with the same stem.
    """
    words = _tokenize(texts)
    needs_stem = (find_word_indices(lexicon_words, words.distinct) < 0)[words.codes]
    doc_indices, word_codes = _distinct_doc_term_pairs(
        parent_indices(words.bounds)[needs_stem], words.codes[needs_stem]
    )
    stems = _generate_stems(words.distinct).dictionary_encode()
    codes = (
        stems.indices.to_numpy().reshape(_MAX_SUFFIX_LENGTH, -1)[:, word_codes].ravel()
    )
    is_stem = (pc.utf8_length(stems.dictionary).to_numpy() >= _MIN_STEM_LENGTH)[codes]
    doc_indices = np.tile(doc_indices, _MAX_SUFFIX_LENGTH)
    return _count_document_frequencies(
        stems.dictionary, codes[is_stem], doc_indices[is_stem], toxic
    )


def _distinct_doc_term_pairs(
    doc_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_terms = codes.max(initial=0) + 1
    return np.divmod(
        pc.unique(pa.array(doc_indices * num_terms + codes)).to_numpy(), num_terms
    )


def _count_document_frequencies(
    terms: pa.Array, codes: np.ndarray, doc_indices: np.ndarray, toxic: pa.Array
) -> list:
    """Count the clean and toxic documents that contain each term.

    Repeats within a document are ignored because they add little signal.
    """
    doc_indices, term_codes = _distinct_doc_term_pairs(doc_indices, codes)
    labels = toxic.to_numpy()[doc_indices]
    counts = [
        np.bincount(term_codes[labels == label], minlength=len(terms))
        for label in (_CLEAN, _TOXIC)
    ]
    return [terms, *counts]


def _fit_lexicon(examples: DataFrame, prior_strength: float) -> Lexicon:
    words, word_scores, default_score = _fit_terms(
        examples, _count_words, prior_strength
    )
    broadcast_words = examples.sparkSession.sparkContext.broadcast(words)
    stems, stem_scores, _ = _fit_terms(
        examples,
        lambda texts, toxic: _count_stems(broadcast_words.value, texts, toxic),
        prior_strength,
    )
    return Lexicon(words, word_scores, stems, stem_scores, default_score)


def _fit_terms(
    examples: DataFrame,
    count_terms: Callable[[pa.Array, pa.Array], list],
    prior_strength: float,
) -> tuple[pa.Array, np.ndarray, float]:
    """Return informative terms, their scores by role, and the pooled score of non-toxic terms."""
    sum_exprs = [F.sum(role).alias(role) for role in ("clean", "toxic")]
    counts = map_texts(examples, count_terms, "term string, clean long, toxic long")
    counts = materialize(counts.groupBy("term").agg(*sum_exprs), "term-counts")
    total_clean, total_toxic = counts.agg(*sum_exprs).first()
    if not total_clean or not total_toxic:
        return pa.array([], pa.string()), np.full((3, 1), np.nan), 0.0
    toxic_share = total_toxic / (total_clean + total_toxic)

    def log_odds(clean: Column, toxic: Column) -> Column:
        return log(
            (toxic / toxic_share + prior_strength)
            / (clean / (1 - toxic_share) + prior_strength)
        )

    def score_if_informative(clean: Column, toxic: Column) -> Column:
        g_statistic = 2 * sum(
            when(
                observed > 0, observed * log(observed / ((clean + toxic) * share))
            ).otherwise(0.0)
            for observed, share in ((clean, 1 - toxic_share), (toxic, toxic_share))
        )
        score = log_odds(clean, toxic)
        return when(
            (g_statistic >= _MIN_G_STATISTIC) & (F.abs(score) >= _MIN_LOG_ODDS), score
        )

    clean, toxic = col("clean"), col("toxic")
    scores_by_role = {
        "as_clean": score_if_informative(greatest(clean - 1, lit(0)), toxic),
        "as_toxic": score_if_informative(clean, greatest(toxic - 1, lit(0))),
        "as_unseen": score_if_informative(clean, toxic),
    }
    is_frequent = (clean >= _MIN_SHARE * total_clean) | (
        toxic >= _MIN_SHARE * total_toxic
    )
    scored = counts.withColumns(
        {role: when(is_frequent, score) for role, score in scores_by_role.items()}
    )
    non_toxic_totals = (
        scored.filter(coalesce(col("as_unseen") < 0, lit(True)))
        .agg(*sum_exprs)
        .fillna(0)
    )
    default_score = non_toxic_totals.select(log_odds(clean, toxic)).first()[0]
    table = scored.dropna(how="all", subset=list(scores_by_role)).toArrow()
    scores = [np.append(table[role].to_numpy(), np.nan) for role in scores_by_role]
    return table["term"].combine_chunks(), np.array(scores), default_score


def _build_scan_column(spark: SparkSession, lexicon: Lexicon, role: Column) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
    scan_udf = make_text_udf(
        spark,
        lambda texts, roles: _find_segments(broadcast_lexicon.value, texts, roles),
        _SCAN_SCHEMA,
    )
    return scan_udf(text_or_empty(), role)


def _find_segments(lexicon: Lexicon, texts: pa.Array, roles: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    word_scores = lexicon.scores(words.distinct)
    score_upper_bounds = words.total(word_scores.max(axis=0).clip(min=0))
    segments: list[list[dict]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(score_upper_bounds > TAIL_START):
        codes = words.codes[words.bounds[row] : words.bounds[row + 1]]
        row_segments = find_maximal_segments(word_scores[roles[row].as_py(), codes])
        if row_segments := [
            segment for segment in row_segments if segment[2] > TAIL_START
        ]:
            matches = _TOKEN_PATTERN.finditer(texts[row].as_py())
            spans = np.fromiter(map(re.Match.span, matches), (np.int64, 2), len(codes))
            segments[row] = [
                {"start": spans[start, 0], "end": spans[end - 1, 1], "log_odds": score}
                for start, end, score in row_segments
            ]
    segment_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
    )
    return make_struct_array(
        n_words=np.diff(words.bounds),
        segments=pa.array(segments, pa.list_(segment_type)),
    )


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Fit the null distribution using the peaks-over-threshold method.

    One pseudo-observation shrinks the decay toward its theoretical value of 1.
    """
    excess = aggregate(
        "scan.segments",
        lit(0.0),
        lambda acc, segment: acc + segment.log_odds - TAIL_START,
    )
    num_words, num_peaks, excess = (
        total or 0
        for total in clean_scans.agg(
            F.sum("scan.n_words"), F.sum(size("scan.segments")), F.sum(excess)
        ).first()
    )
    return NullDistribution(
        rate=(num_peaks + 1) / (num_words + 1),
        decay=round((num_peaks + 1) / (excess + 1), 9),
    )


def _fit_calibration_curve(examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of label on evidence, using a histogram of at most 2,002 cells."""
    evidence_bin = F.round(least("evidence", lit(50.0)) * 20) / 20
    histogram = np.array(
        sorted(examples.groupBy(evidence_bin, "toxic").count().collect()), float
    )
    evidence, toxic, counts = histogram.reshape(-1, 3).T
    features = np.column_stack([np.ones_like(evidence), evidence])
    # A weak prior keeps the weights finite if the classes are perfectly separable or one is missing.
    prior_mean = np.array([-4.0, 2.0])
    l2_penalty = 0.5
    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - toxic)) + l2_penalty * (
            weights - prior_mean
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
