"""Deduplicate passages with line-level content-defined chunking, using only DataFrame functions.

A rolling hash over each pair of adjacent line hashes selects the chunk boundaries. A chunk starts
at a boundary pair and ends at the first one that satisfies the minimum size. This depends only on
the chunk's own lines, so a passage yields the same chunks at any position. A pair's probability of
being a boundary grows with its size in bytes: chunks may overlap, but their number scales with text
size rather than line count.

Chunk hashes only identify candidate duplicates. A candidate is removed after a line-by-line
comparison with the first occurrence, which extends past both ends to cover the passage's edges.

Chunks are counted by hash alone, and every join on a hash uses ``join_dimension``, so Spark can
split skewed partitions if a passage appears in a third of the corpus. Texts are shuffled once, by
document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.frames import document_key, evaluate_once
from tillroll.plans.lookup import join_dimension
from tillroll.sources.scratch import materialize

# As usual in content-defined chunking, force a cut if no boundary occurs within the maximum size.
_MAX_CHUNK_LINES = 64


def remove_repeated_chunks(
    docs: DataFrame,
    min_bytes: int = 50,
    boundary_spacing: int = 64,
    context_lines: int = 8,
    hash_bits: int = 64,
    report_as: str | None = "removed_lines",
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and list the removed 0-based lines in ``report_as``.

    A chunk has at least ``min_bytes`` and two non-blank lines. Boundaries are roughly
    ``boundary_spacing`` bytes apart. Both ends of a text, and any line pair of at least twice that
    size, are always boundaries.

    The first occurrence of a chunk is kept, ordered by ``doc_id`` (nulls last), then by position.
    Up to ``context_lines`` lines on either side of a duplicate are also removed while they match
    those around the first occurrence; the limit scales with the number of lines between boundaries.
    Lowering ``hash_bits`` can miss duplicates through collisions, but never causes false positives.

    All input rows are preserved, and texts are searched in full regardless of length. Null and
    empty texts are unchanged, and a text with every line removed becomes empty. Rows with the same
    id and text count as one document and get the same result. An existing ``report_as`` column is
    overwritten, and all other columns pass through unchanged.
    """
    chunks = docs.select(
        document_key().alias("doc"),
        inline(_build_chunks(min_bytes, boundary_spacing, context_lines, hash_bits)),
    )
    matches = materialize(
        _find_candidate_matches(materialize(chunks, "chunks")), "matches"
    )

    # Wrap the row in an array to prevent column pruning, so its three consumers reuse one shuffle.
    rows = docs.select(document_key().alias("doc"), array(struct("*")).alias("boxed"))
    spans = _verify_matches(rows, matches).groupBy("doc")
    spans = spans.agg(collect_set(struct("start", "end")).alias("spans"))
    rows_with_spans = join_dimension(rows, spans, ["doc"], "left")
    return rows_with_spans.select(
        _remove_spans(col("spans"), report_as).alias("row")
    ).select("row.*")


def _unbox_row() -> Column:
    return element_at("boxed", 1)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _build_chunks(
    min_bytes: int, boundary_spacing: int, context_lines: int, hash_bits: int
) -> Column:
    """Return ``start``, ``end`` (exclusive), ``reach`` and ``hash`` for each chunk of the text."""

    def build_chunk(lines: Column, sizes: Column, span: Column) -> Column:
        line_count = span.end - span.start
        lines_per_boundary = (
            boundary_spacing
            * line_count
            / _array_sum(F.slice(sizes, span.start + 1, line_count))
        )
        digest = xxhash64(F.slice(lines, span.start + 1, line_count), line_count)
        span = span.withField(
            "reach", context_lines * ceil(lines_per_boundary).cast("int")
        )
        return span.withField("hash", shiftrightunsigned(digest, 64 - hash_bits))

    def chunk_lines(lines: Column) -> Column:
        def chunk_with_sizes(sizes: Column) -> Column:
            boundaries = _detect_boundaries(lines, sizes, boundary_spacing)
            spans = evaluate_once(
                boundaries, lambda flags: _build_chunk_spans(flags, sizes, min_bytes)
            )
            return transform(spans, lambda span: build_chunk(lines, sizes, span))

        return evaluate_once(transform(lines, _non_blank_bytes), chunk_with_sizes)

    return evaluate_once(_split_lines(coalesce("text", lit(""))), chunk_lines)


def _array_sum(sizes: Column) -> Column:
    return aggregate(sizes, lit(0), lambda total, size: total + size)


def _non_blank_bytes(line: Column) -> Column:
    return when(line.rlike(r"\S"), octet_length(line)).otherwise(0)


def _detect_boundaries(lines: Column, sizes: Column, boundary_spacing: int) -> Column:
    """Flag whether each pair of adjacent lines is a chunk boundary."""

    def is_boundary(rolling_hash: Column, index: Column) -> Column:
        is_first_or_last = (index == 0) | (index == F.size(sizes) - 2)
        return is_first_or_last | (
            pmod(rolling_hash, lit(2 * boundary_spacing))
            < sizes[index] + sizes[index + 1]
        )

    hashes = transform(lines, lambda line: xxhash64(line))
    return transform(evaluate_once(hashes, _rolling_hashes), is_boundary)


def _rolling_hashes(hashes: Column) -> Column:
    """Compute a cyclic polynomial hash for each pair of adjacent lines."""

    def hash_pair(line_hash: Column, index: Column) -> Column:
        rotated = shiftleft(line_hash, 32).bitwiseOR(shiftrightunsigned(line_hash, 32))
        return rotated.bitwiseXOR(hashes[index + 1])

    return transform(F.slice(hashes, 1, F.size(hashes) - 1), hash_pair)


def _build_chunk_spans(boundaries: Column, sizes: Column, min_bytes: int) -> Column:
    """Build a span from each boundary to the first boundary that meets the minimum chunk size."""

    def meets_min_size(span_sizes: Column) -> Column:
        return _array_sum(span_sizes) >= greatest(
            lit(min_bytes), array_max(span_sizes) + 1
        )

    def build_span(is_boundary: Column, start: Column) -> Column:
        max_end = least(start + _MAX_CHUNK_LINES, F.size(sizes))

        def keep_first_valid_end(acc: Column, end: Column) -> Column:
            can_end = boundaries[end - 2] | (end == max_end)
            span_sizes = F.slice(sizes, start + 1, end - start)
            return coalesce(acc, when(can_end & meets_min_size(span_sizes), end))

        end = aggregate(
            sequence(start + 2, max_end), lit(None).cast("int"), keep_first_valid_end
        )
        return struct(start.alias("start"), when(is_boundary, end).alias("end"))

    return F.filter(
        transform(boundaries, build_span), lambda span: span.end.isNotNull()
    )


def _find_candidate_matches(chunks: DataFrame) -> DataFrame:
    """Find spans ``[start, end)`` of ``doc`` whose hashes match ``source`` at offset ``shift``.

    Contiguous chunks with the same source and offset are merged, so a copied page is one match.
    """
    position = struct("doc", "start")
    first_occurrences = chunks.groupBy("hash").agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    duplicates = join_dimension(
        chunks, first_occurrences.filter(col("count") > 1), ["hash"]
    )
    duplicates = duplicates.filter(position != col("first")).select(
        "doc",
        col("first.doc").alias("source"),
        (col("first.start") - col("start")).alias("shift"),
        "start",
        "end",
        "reach",
    )
    window = Window.partitionBy("doc", "source", "shift").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = duplicates.distinct().withColumn("after_gap", col("start") > prev_max_end)
    runs = runs.withColumn("run", count_if("after_gap").over(window))
    runs = runs.groupBy("doc", "source", "shift", "run")
    return runs.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("reach").alias("reach"),
    ).drop("run")


def _verify_matches(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` of byte-identical matches, including matching context.

    Lines are compared individually, so each source line is fetched once, no matter how many
    different spans were copied from that source.
    """
    line_index, start, end, context_lines = map(col, ["at", "start", "end", "reach"])
    context_range = sequence(start - context_lines, end + context_lines - 1)
    requests = matches.withColumn("at", explode(context_range)).drop("reach")
    requests = requests.withColumn("source_at", line_index + col("shift")).filter(
        "at >= 0 AND source_at >= 0"
    )
    source_requests = requests.select(
        col("source").alias("doc"), col("source_at").alias("at")
    )
    source_lines = (
        _with_lines(rows, source_requests.distinct())
        .distinct()
        .toDF("source", "source_at", "first")
    )
    line_pairs = join_dimension(
        _with_lines(rows, requests), source_lines, ["source", "source_at"]
    )

    is_mismatch = col("line") != col("first")
    match_bounds = line_pairs.groupBy("doc", "source", "shift", "start", "end").agg(
        greatest(
            F.min(line_index),
            F.max(when(is_mismatch & (line_index < start), line_index + 1)),
        ).alias("from"),
        least(
            F.max(line_index) + 1,
            F.min(when(is_mismatch & (line_index >= start), line_index)),
        ).alias("to"),
    )
    confirmed = match_bounds.filter(col("to") >= end)
    return confirmed.select("doc", "from", "to").toDF("doc", "start", "end")


def _with_lines(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``line``, the bytes of line ``at`` in ``doc``, dropping requests past the last line."""

    def attach_lines(lines: Column) -> Column:
        in_bounds = F.filter("asked", lambda request: request.at < F.size(lines))
        return transform(
            in_bounds,
            lambda request: request.withField("line", lines[request.at].cast("binary")),
        )

    requests_by_doc = requests.groupBy("doc").agg(
        collect_list(struct("*")).alias("asked")
    )
    # Force a sort-merge join: Spark underestimates exploded data and might broadcast it.
    joined = join_dimension(rows, requests_by_doc.hint("merge"), ["doc"])
    return joined.select(
        inline(evaluate_once(_split_lines(_unbox_row().text), attach_lines))
    )


def _remove_spans(spans: Column, report_as: str | None) -> Column:
    """Return the row with the lines in ``spans`` removed. Spans may overlap or be null."""

    def join_remaining_lines(lines: Column, removed_indices: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    def update_row(removed_indices: Column) -> Column:
        deduplicated = evaluate_once(
            _split_lines(_unbox_row().text),
            lambda lines: join_remaining_lines(lines, removed_indices),
        )
        text = when(F.size(removed_indices) > 0, deduplicated).otherwise(
            _unbox_row().text
        )
        row = _unbox_row().withField("text", text)
        return row.withField(report_as, removed_indices) if report_as else row

    line_indices = flatten(
        transform(spans, lambda span: sequence(span.start, span.end - 1))
    )
    empty_array = array().cast("array<int>")
    return evaluate_once(
        coalesce(sort_array(array_distinct(line_indices)), empty_array), update_row
    )
