"""Read raw records from JSON Lines files and files containing a single JSON array.

Spark splits JSON Lines natively, but would read a whole array in one task. Arrays are therefore
split on their most common record prefix, such as ``{"transaction_id"``. Each fragment is parsed
independently, so a malformed record does not affect the others: parsing resynchronizes at the next
prefix. Fragments are reassembled only where a split falls inside a record.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
    zeroifnull,
)

from tillroll.concurrency import map_concurrently
from tillroll.functions.json_values import (
    JSON_STRING_PATTERN,
    split_array_elements,
    count_unclosed_brackets,
    parse_array,
)
from tillroll.plans.ordered import NearestValue, RunningTotal, scan_in_order
from tillroll.plans.totals import union_by_name
from tillroll.sources import files
from tillroll.sources.scratch import materialize

# Brackets further apart than this are treated as two malformed records, not one valid record.
MAX_RECORD_BYTES = 256 * 2**20

_HEAD_BYTES = 2**14
_WHITESPACE = " \t\r\n"
_ARRAY_START_PATTERN = r"\A\ufeff?\s*\["
# Detects JSON Lines starting with "[": another value follows the first line without a separator.
_LINE_DELIMITED_ARRAY_PATTERN = re.compile(
    r"\s*\[[^\n]*(?<![\[,:\s])[ \t\r]*\n\s*[\[{]"
)
_BRACKET_PATTERN = re.compile(
    rf'(?P<opening>\{{\s*"\w+")|{JSON_STRING_PATTERN}|[\[\]{{}}]'
)


def split_by_json_format(
    spark: SparkSession, entries: Sequence[files.FileEntry]
) -> tuple[list[str], DataFrame | None]:
    """Return the JSON Lines paths and the records of the JSON array files (None if there are none).

    The records have the same columns as the output of ``read_text``.
    """
    jsonl_paths = []
    paths_by_prefix = defaultdict(list)
    for entry, head in zip(
        entries,
        map_concurrently(spark, lambda entry: _read_head(spark, entry), entries),
    ):
        if re.match(
            _ARRAY_START_PATTERN, head
        ) and not _LINE_DELIMITED_ARRAY_PATTERN.match(head):
            paths_by_prefix[_infer_record_prefix(head)].append(entry.path)
        else:
            jsonl_paths.append(entry.path)
    array_dfs = [
        _read_array_records(spark, paths, prefix)
        for prefix, paths in paths_by_prefix.items()
    ]
    return jsonl_paths, union_by_name(array_dfs) if array_dfs else None


def read_text(
    spark: SparkSession, paths: list[str], **options: str | bool
) -> DataFrame:
    """Read each line as ``body``, along with the columns from ``source_position_columns``."""
    lines_df = spark.read.text(paths, recursiveFileLookup=True, **options)
    return lines_df.select(*source_position_columns(), col("value").alias("body"))


def source_position_columns() -> list[Column]:
    """Return columns for a row's source file ``path`` and its sort keys ``offset`` and ``index``."""
    return [
        percent_decode(col("_metadata.file_path")).alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        _row_index_in_partition().alias("index"),
    ]


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URL or partition directory name."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def _read_head(spark: SparkSession, entry: files.FileEntry) -> str:
    head = (
        b""
        if entry.is_folder
        else files.read_first_bytes(spark, entry.path, _HEAD_BYTES)
    )
    return head.decode(errors="replace")


def _infer_record_prefix(head: str) -> str:
    """Return the most common record prefix in ``head``, or ``{`` if none is found."""
    prefix_counts: Counter[str] = Counter()
    depth = 0
    for token in _BRACKET_PATTERN.finditer(head):
        if token["opening"] and depth == 1:
            prefix_counts[token["opening"]] += 1
        depth += (token[0][0] in "[{") - (token[0][0] in "]}")
    return max(prefix_counts, key=prefix_counts.get, default="{")


def _read_array_records(
    spark: SparkSession, paths: list[str], prefix: str
) -> DataFrame:
    fragments_df = _pieces(spark, paths, prefix)
    # Only a fragment with excess closing brackets can end a record started in an earlier fragment.
    if fragments_df.filter(count_unclosed_brackets(col("body")) < 0).isEmpty():
        records_df = fragments_df.withColumn(
            "body", explode(_split_elements(col("body")))
        )
        return records_df.withColumn("index", _row_index_in_partition())
    parts = col("parts.body")
    elements = coalesce(
        parse_array(
            concat(lit("["), _strip_trailing_comma(array_join(parts, "")), lit("]"))
        ),
        flatten(transform(parts, _split_elements)),
    )
    return _reassemble_fragments(fragments_df).select(
        "path", "offset", posexplode(elements).alias("index", "body")
    )


def _pieces(spark: SparkSession, paths: list[str], prefix: str) -> DataFrame:
    """Split JSON array files into fragments before each ``prefix``, dropping the outer brackets."""
    trimmed = rtrim("body", lit(_WHITESPACE))
    before_first_prefix = regexp_replace(trimmed, _ARRAY_START_PATTERN, "")
    first_fragment = when(trimmed.rlike(_ARRAY_START_PATTERN), before_first_prefix)
    fragments_df = read_text(spark, paths, lineSep=prefix)
    fragments_df = fragments_df.withColumn(
        "body", first_fragment.otherwise(concat(lit(prefix), trimmed))
    )
    body = col("body")
    is_array_end = body.endswith("]") & (count_unclosed_brackets(body) != 0)
    return fragments_df.withColumn(
        "body", when(is_array_end, left(body, length(body) - 1)).otherwise(body)
    )


def _strip_trailing_comma(piece: Column) -> Column:
    return rtrim(piece, lit(f",{_WHITESPACE}"))


def _split_elements(piece: Column) -> Column:
    return split_array_elements(_strip_trailing_comma(piece))


def _reassemble_fragments(fragments_df: DataFrame) -> DataFrame:
    """Group fragments into spans of balanced brackets, as ``parts`` per ``path`` and ``offset``.

    A fragment with unclosed brackets starts a span if a later one closes exactly those brackets.
    Otherwise it is treated as truncated and forms its own group.
    """
    metric_cols = {
        "opens": count_unclosed_brackets(col("body")),
        "bytes": octet_length("body") + 1,
    }
    fragments_df = scan_in_order(
        materialize(fragments_df.withColumns(metric_cols), "pieces"),
        keys=["path"],
        order=["offset", "index"],
        scans={"depth": RunningTotal("opens"), "end": RunningTotal("bytes")},
    )
    fragments_df = materialize(fragments_df, "pieces")

    depth_delta = col("opens")
    end = col("end")
    closing = col("partner")
    unbalanced_df = fragments_df.filter(depth_delta != 0).select(
        "path",
        "end",
        struct("opens", "end").alias("own"),
        (col("depth") - greatest(depth_delta, lit(0))).alias("level"),
    )
    next_at_same_depth = {"partner": NearestValue("own", ahead=True)}
    spans_df = scan_in_order(
        unbalanced_df, ["path", "level"], ["end"], next_at_same_depth
    ).filter(
        (col("own.opens") > 0)
        & (closing.opens < 0)
        & (closing.end - end <= MAX_RECORD_BYTES)
    )
    boundaries_df = spans_df.select(
        "path", explode(create_map(end, lit(1), closing.end, lit(-1)))
    )
    marked_df = fragments_df.join(
        boundaries_df.toDF("path", "end", "edge"), ["path", "end"], "left"
    ).fillna(0)

    marked_df = scan_in_order(
        marked_df, ["path"], ["end"], {"within": RunningTotal("edge")}, fragments_df
    )
    marked_df = marked_df.withColumn("boundary", when(col("within") == 0, end))
    marked_df = scan_in_order(
        marked_df, ["path"], ["end"], {"start": NearestValue("boundary")}, fragments_df
    )
    parts = sort_array(collect_list(struct("end", "body"))).alias("parts")
    return marked_df.groupBy("path", zeroifnull("start").alias("offset")).agg(parts)
