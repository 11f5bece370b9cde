"""End-to-end corpus pipeline tests. Made-up words stand in for toxic terms."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    has_own_columns,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_line_chunks import PASSAGE, page
from tests.llm.test_toxicity import LABELS_SCHEMA, make_toxic_text
from tests.support import make_df, rows
from tillroll.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSTHROUGH_COLUMNS = [
    "row",
    "doc",
    "score",
    "removed_lines",
    "fingerprint",
    "topic",
    "probability",
    "length",
]


def write_corpus(spark, corpus_dir, texts, labels):
    records = [
        (
            doc_id,
            text,
            ["en", "de", None][(doc_id or 0) % 3],
            "rare" if (doc_id or 0) % 7 == 1 else "hot",
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, records), PASSTHROUGH_COLUMNS
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    texts = [
        (n, make_toxic_text(n) if n % 5 == 0 else prose(n, 80)) for n in range(600)
    ]
    texts += [(700, page([prose(700)], PASSAGE)), (701, page(PASSAGE, [prose(701)]))]
    texts += [
        (710, prose(710, 3000)),
        (711, f"{prose(710, 3000)} edited"),
        texts[1],
        (None, "no id"),
    ]
    texts += enumerate(EDGE_CASE_TEXTS, start=800)
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts, labels)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(records):
    return sorted(-1 if row.doc_id is None else row.doc_id for row in records)


def test_drops_labelled_and_unlabelled_toxic_documents(after):
    assert set(range(600)) - set(ids(after["toxicity"])) == set(range(0, 600, 5))


def test_line_dedup_removes_duplicate_passage_but_keeps_document(after):
    assert ids(after["line_dedup"]) == ids(after["toxicity"])
    [deduped_doc] = [row for row in after["line_dedup"] if row.doc_id == 701]
    assert (deduped_doc.text, deduped_doc.n_chars) == (prose(701), len(prose(701)))


def test_keeps_one_document_per_near_duplicate_group(after):
    assert ids(after["simhash_near_dedup"]) == sorted(
        set(ids(after["line_dedup"])) - {711, 801, 802}
    )


def test_mixing_upweights_rare_source_and_preserves_columns(after):
    def get_rare_share(records):
        return sum(row.source == "rare" for row in records) / len(records)

    assert set(ids(after["mixing"])) < set(ids(after["simhash_near_dedup"]))
    assert get_rare_share(after["mixing"]) > 1.5 * get_rare_share(
        after["simhash_near_dedup"]
    )
    assert all(has_own_columns(row, PASSTHROUGH_COLUMNS) for row in after["mixing"])


def test_packed_documents_match_mixing_output(after):
    assert ids(row for row in after["packing"] if row.piece == 0) == ids(
        after["mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []


def test_written_sequences_contain_sampled_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, [(21 * n, prose(n)) for n in range(40)], []
    )
    [sequence] = corpus_pipeline.write_sequences(
        spark, corpus_dir, str(tmp_path / "out")
    ).collect()
    assert (
        len(sequence.ids) == 4 * sequence.length
        and 10 < len(set(sequence.doc_ids)) < 30
    )
