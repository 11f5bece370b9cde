import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_own_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows
from tillroll.llm.line_chunks import remove_repeated_chunks
from tillroll.sources.scratch import materialize


def lines(seed, count):
    return [prose(f"{seed}-{n}", 9) for n in range(count)]


def page(*parts):
    return "\n".join(line for part in parts for line in part)


PASSAGE = lines("shared", 12)


@pytest.fixture(scope="module")
def cases():
    """Map each test case name to (doc_id, input text, expected text)."""

    def make_unchanged_case(doc_id, text):
        return doc_id, text, text

    repeated = lines("refrain", 10)
    filler = lines("bulk", 30_000)
    null_id_lines = lines("late", 10)
    shifted_cases = {
        f"shifted by {n}": (
            10 + n,
            page(lines(n, n), PASSAGE, lines(-n - 1, 7 - n)),
            page(lines(n, n), lines(-n - 1, 7 - n)),
        )
        for n in range(8)
    }
    return {
        "first occurrence": make_unchanged_case(
            1, page(lines("a", 3), PASSAGE, lines("b", 2))
        ),
        "repeated first row": make_unchanged_case(
            1, page(lines("a", 3), PASSAGE, lines("b", 2))
        ),
        **shifted_cases,
        "repeated later row": shifted_cases["shifted by 3"],
        "nothing else": (2, page(PASSAGE), ""),
        "one shared line": make_unchanged_case(
            3, page(lines("c", 3), PASSAGE[4:5], lines("d", 3))
        ),
        "other case": make_unchanged_case(4, page(PASSAGE).upper()),
        "twice in one text": (
            5,
            page(repeated, ["between"], repeated),
            page(repeated, ["between"]),
        ),
        "very long": (6, page(filler, PASSAGE, [""]), page(filler, [""])),
        "null id": (None, page(null_id_lines, ["own"]), "own"),
        "before a null id": make_unchanged_case(99, page(null_id_lines)),
        "short lines": make_unchanged_case(7, "a\nb\n\n\n\n"),
        "short lines again": make_unchanged_case(8, "a\nb\n\n\n\n"),
        **{
            f"odd {n}": make_unchanged_case(50 + n, text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        },
    }


def test_removes_duplicate_passages_at_any_offset_and_preserves_other_data(
    spark, cases
):
    docs = spark.createDataFrame(
        [(doc_id, text, name) for name, (doc_id, text, _) in cases.items()],
        "doc_id long, text string, name string",
    )
    result = remove_repeated_chunks(with_conflicting_columns(docs)).collect()
    assert len(result) == len(cases) and all(map(has_own_columns, result))
    assert [row.name for row in result if row.text != cases[row.name][2]] == []
    removed = {row.name: row.removed_lines for row in result}
    assert removed["shifted by 2"] == list(range(2, 14)) and removed["odd 0"] == []


def count_removed_lines(spark, passages):
    """Embed each passage in three documents and count the lines removed from the last two."""
    texts = [
        page(
            lines(f"before {n} {copy}", copy + 1),
            passage,
            lines(f"after {n} {copy}", 2),
        )
        for n, passage in enumerate(passages)
        for copy in range(3)
    ]
    result_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
    counts = [
        len(removed) for _, removed in sorted(rows(result_df, "doc_id removed_lines"))
    ]
    assert not any(counts[::3])
    return list(zip(counts[1::3], counts[2::3]))


def test_deduplicates_two_long_lines_with_or_without_blank_separator(spark):
    passages = [
        [prose(f"a{n}", 40), *[""] * (n % 2), prose(f"b{n}", 40)] for n in range(60)
    ]
    assert count_removed_lines(spark, passages) == [(len(p), len(p)) for p in passages]


def test_deduplicates_short_line_menus_at_any_offset(spark):
    menus = [[f"menu {n} item {item}" for item in range(25)] for n in range(60)]
    removed_counts = count_removed_lines(spark, menus)
    assert sum(counts == (25, 25) for counts in removed_counts) >= 54


def test_hash_collisions_do_not_remove_first_occurrences(spark):
    rng = random.Random(1)
    texts = [page(lines(n, 8), PASSAGE * rng.randint(0, 1)) for n in range(40)]
    result_df = remove_repeated_chunks(documents(spark, enumerate(texts)), hash_bits=3)
    remaining_lines = [
        line for (text,) in rows(result_df, "text") for line in text.split("\n")
    ]
    assert set(remaining_lines) == {line for text in texts for line in text.split("\n")}


def test_plan_scans_text_once_without_python_udfs_or_cartesian_joins(spark):
    docs = materialize(
        documents(spark, [(n, page(lines(n, 2), PASSAGE)) for n in range(50)]), "docs"
    )
    plan = get_executed_plan(remove_repeated_chunks(with_conflicting_columns(docs)))
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text", plan)) == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian", plan)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_chunks(documents(spark, []))) == []
