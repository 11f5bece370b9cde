"""Text quality filters based on tokenizer fertility.

Public tokenizers were trained on ordinary prose, so prose encodes to few tokens, rarely needs byte
fallback and has high token entropy. Leftover markup, all-caps text, mojibake and lists do not.
Typical values vary by language, so each language has its own bands (accepted ranges).

Metrics are computed in one pass over the texts. Bands are fitted on histograms of all documents.
"""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    percentile,
    size,
    sqrt,
    struct,
    when,
)

from tillroll.llm.arrays import (
    sizes_to_offsets,
    factorize,
    parent_indices,
    make_struct_array,
    sums,
)
from tillroll.llm.tasks import make_text_udf, text_or_empty
from tillroll.llm.vocabularies import Encoder, Tokens, VocabularyFile, encoder_for
from tillroll.llm.words import Words, split_words
from tillroll.plans.lookup import join_dimension
from tillroll.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

# Supported Unicode scripts. A text is assigned the most common script among its words.
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Thai Han Hiragana Katakana Hangul".split()

# Metric name -> minimum standard deviation, used as a floor for low-variance cohorts.
MEASURES = {"chars_per_token": 0.05, "byte_fallback_share": 0.01, "token_entropy": 0.01}

_ENTROPY_WINDOW = 128
# Word count at which sampling variance equals the variance between documents.
_MIN_STABLE_WORDS = 50
_SLICE_BYTES = 3 * 2**20
_IQR_PER_STDDEV = 1.349

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASUREMENT_SCHEMA = (
    "".join(f"{name} long, " for name in _COUNT_COLUMNS)
    + "script string, values array<double>"
)


def measure_names(vocab_paths: Sequence[str]) -> list[str]:
    """Return the keys of the ``fertility`` map for the given tokenizer files."""
    return [
        f"{Path(path).stem}.{metric}" for path in vocab_paths for metric in MEASURES
    ]


def measure_texts(docs: DataFrame, vocab_paths: Sequence[str]) -> DataFrame:
    """Add word statistics, the detected ``script``, and ``fertility`` metrics for each tokenizer.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a repeated word trigram.
    ``base_failed`` flags texts with fewer than 50 words or over half their words in such trigrams.

    ``fertility`` maps "<vocabulary>.<metric>" to a value. Words are encoded individually, so layout
    has no effect. Entropy is normalised by its per-window maximum and averaged over windows of about
    128 tokens, which makes it comparable across text lengths.

    Rows are measured independently, without truncation or deduplication, and empty input returns no
    rows. Null or blank text gets all zeros and the script "Other". Existing columns with the same
    names as the new ones are overwritten; all others are preserved.
    """
    spark = docs.sparkSession
    vocab_files = spark.sparkContext.broadcast(
        [VocabularyFile.read(path) for path in vocab_paths]
    )
    metric_names = measure_names(vocab_paths)
    if not metric_names or len(set(metric_names)) < len(metric_names):
        raise ValueError("name at least one tokenizer file, and no two alike")
    measure_udf = make_text_udf(
        spark,
        lambda texts: _measure_batch(texts, vocab_files.value),
        _MEASUREMENT_SCHEMA,
        _SLICE_BYTES,
    )
    measured = docs.withColumn("fertility", measure_udf(text_or_empty()))
    stats = measured["fertility"]
    too_repetitive = 100 * stats.n_repeat_words > MAX_REPEATED_PERCENT * stats.n_words
    return measured.withColumns(
        {
            **{name: stats[name] for name in [*_COUNT_COLUMNS, "script"]},
            "base_failed": (stats.n_words < MIN_WORDS) | too_repetitive,
            "fertility": map_from_arrays(lit(metric_names), stats["values"]),
        }
    )


def fit_bands(
    measured: DataFrame, deviations: float = 5.0, min_documents: int = 30
) -> DataFrame:
    """Fit ``bands`` per cohort and metric: the median +/- ``deviations`` standard deviations.

    A cohort is a (``lang``, ``script``) pair, or a whole script when ``lang`` is null. It needs at
    least ``min_documents`` that pass the base rules. The standard deviation is estimated from the
    quartile closest to the median, because low-quality text skews the distribution to one side and
    would widen the band meant to reject it. Entropy has no upper bound.
    """
    metrics = measured.filter(~col("base_failed")).select(
        "lang", "script", explode("fertility")
    )
    histogram = metrics.groupBy(
        "lang", "script", "key", F.round("value", 3).alias("value")
    ).count()
    languages = array_distinct(array("lang", lit(None)))
    quartiles = percentile("value", [0.25, 0.5, 0.75], col("count"))
    cohort_stats = (
        histogram.withColumn("lang", explode(languages))
        .groupBy("lang", "script", "key")
        .agg(quartiles.alias("quartiles"), F.sum("count").alias("documents"))
        .filter(col("documents") >= min_documents)
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    min_stddev = coalesce(
        *(
            when(col("key").endswith(metric), floor)
            for metric, floor in MEASURES.items()
        )
    )
    stddev = 2 * least(median - q1, q3 - median) / _IQR_PER_STDDEV
    margin = deviations * greatest(stddev, min_stddev)
    upper_margin = when(~col("key").endswith("token_entropy"), margin).otherwise(
        float("inf")
    )
    band = struct(
        median.alias("median"), margin.alias("below"), upper_margin.alias("above")
    )
    bands = map_from_entries(collect_list(struct("key", band)))
    return cohort_stats.groupBy("lang", "script").agg(bands.alias("bands"))


def apply_bands(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``out_of_band``, the metrics outside their bands, and the ``kept`` flag.

    Rows whose language is null or has no bands fall back to the script-level bands. If those are
    also missing, only the base rules apply. Bands widen for short texts, whose metrics are
    noisier. Bounds are inclusive.
    """
    language_bands = bands.filter(col("lang").isNotNull())
    script_bands = bands.filter(col("lang").isNull()).select(
        "script", col("bands").alias("wider")
    )
    df = measured.select("lang", "script", struct("*").alias("row"))
    df = join_dimension(df, language_bands, ["lang", "script"], "left")
    df = df.join(broadcast(script_bands), "script", "left")
    row = col("row")

    def is_out_of_band(name: Column, value: Column) -> Column:
        band = coalesce("bands", "wider")[name]
        noise_scale = sqrt(1 + _MIN_STABLE_WORDS / greatest(row.n_words, lit(1)))
        return ~((value - band.median) / noise_scale).between(-band.below, band.above)

    failed_metrics = map_keys(map_filter(row.fertility, is_out_of_band))
    passes_filters = ~row.base_failed & (size(failed_metrics) == 0)
    flagged_row = row.withField("kept", passes_filters).withField(
        "out_of_band", failed_metrics
    )
    return df.select(flagged_row.alias("row")).select("row.*")


def drop_junk(docs: DataFrame, vocab_paths: Sequence[str]) -> DataFrame:
    """Compute metrics, fit and apply bands, and return the passing rows with their original columns."""
    df = docs.select("text", "lang", struct("*").alias("original"))
    measured = materialize(measure_texts(df, vocab_paths).drop("text"), "fertility")
    flagged = apply_bands(measured, materialize(fit_bands(measured), "bands"))
    return flagged.filter("kept").select("original.*")


def _measure_batch(texts: pa.Array, vocab_files: Sequence[VocabularyFile]) -> pa.Array:
    words = split_words(texts)
    char_counts = words.total(pc.utf8_length(words.distinct).to_numpy())
    metrics = np.column_stack(
        [
            _compute_fertility(encoder_for(file), words, char_counts)
            for file in vocab_files
        ]
    )
    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=char_counts,
        n_symbols=pc.count_substring_regex(texts, SYMBOLS),
        n_dup_lines=list(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        n_repeat_words=_count_repeated_words(words),
        script=_detect_scripts(words),
        values=pa.FixedSizeListArray.from_arrays(metrics.ravel(), metrics.shape[1]),
    )


def _compute_fertility(
    encoder: Encoder, words: Words, char_counts: np.ndarray
) -> np.ndarray:
    tokens = encoder.encode_words(words)
    token_counts = np.maximum(np.diff(tokens.bounds), 1)
    fallback_counts = sums(encoder.is_raw_byte[tokens.ids], tokens.bounds)
    return np.column_stack(
        [
            char_counts / token_counts,
            fallback_counts / token_counts,
            _compute_entropy(tokens),
        ]
    )


def _compute_entropy(tokens: Tokens) -> np.ndarray:
    token_counts = np.diff(tokens.bounds)
    window_counts = -(-token_counts // _ENTROPY_WINDOW)
    window_offsets = sizes_to_offsets(window_counts)
    text_ids = parent_indices(window_offsets)
    window_sizes = (
        token_counts[text_ids] + np.arange(len(text_ids)) - window_offsets[text_ids]
    ) // window_counts[text_ids]

    token_keys = np.repeat(np.arange(len(window_sizes)) << 32, window_sizes)
    token_keys |= tokens.ids
    token_keys.sort()
    is_run_start = np.ones(len(token_keys), bool)
    is_run_start[1:] = token_keys[1:] != token_keys[:-1]
    run_starts = np.flatnonzero(is_run_start)
    frequencies = np.arange(_ENTROPY_WINDOW + 1)
    n_log_n = (frequencies * np.log(frequencies.clip(min=1)))[
        np.diff(run_starts, append=len(token_keys))
    ]
    window_sums = sums(
        n_log_n, np.searchsorted(run_starts, sizes_to_offsets(window_sizes))
    )
    normalized_entropy = 1 - window_sums / (
        window_sizes * np.log(window_sizes.clip(min=2))
    )
    return sums(normalized_entropy, window_offsets) / window_counts.clip(min=1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids = parent_indices(words.bounds)
    codes = words.codes
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts] * vocab_size + codes[starts]
    for offset in (1, 2):
        ngram_ids = factorize(ngram_ids * vocab_size + codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return sums(is_covered, words.bounds)


def _detect_scripts(words: Words) -> pa.Array:
    script_counts = np.zeros((1 + len(SCRIPTS), len(words.bounds) - 1), np.int64)
    unmatched = np.arange(len(words.distinct))
    for i, script in enumerate(SCRIPTS, start=1):
        matches = pc.match_substring_regex(
            words.distinct.take(unmatched), rf"\p{{{script}}}"
        )
        if (matches := matches.to_numpy(zero_copy_only=False)).any():
            script_counts[i] = words.total(
                np.bincount(unmatched[matches], None, len(words.distinct))
            )
            unmatched = unmatched[~matches]
    return pa.array(["Other", *SCRIPTS]).take(script_counts.argmax(axis=0))
