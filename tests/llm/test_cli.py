import numpy as np
import pytest

from tests.llm.corpus import has_own_columns, prose, with_conflicting_columns
from tests.support import make_df, rows
from tillroll.llm import cli

PASSTHROUGH_COLUMNS = ["kept", "script", "row"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    records = [(n, prose(n, 100), "en", "web" if n % 2 else "books") for n in range(40)]
    records += [(40, prose(0, 100).replace(" ", " | "), "en", "web")]
    df = make_df(spark, "doc_id long, text string, lang string, source string", records)
    with_conflicting_columns(df, PASSTHROUGH_COLUMNS).write.parquet(path)
    return path


@pytest.fixture
def run(spark, docs, tmp_path):
    def run_command(command, *options):
        cli.main([command, docs, str(tmp_path / "out"), *options])
        return spark.read.parquet(str(tmp_path / "out"))

    return run_command


def test_drop_junk_filters_rows_and_preserves_columns(run):
    result = run("drop-junk").collect()
    assert sorted(row.doc_id for row in result) == list(range(40))
    assert all(has_own_columns(row, PASSTHROUGH_COLUMNS) for row in result)


def test_mix_accepts_json_weights(run):
    mixed_df = run("mix", "--weights", '{"source": {"books": 1}}', "--fraction", "0.3")
    assert set(rows(mixed_df, "source")) == {("books",)}


def test_pack_appends_end_id_to_each_document(run):
    sequences = run("pack", "--capacity", "512", "--end-id", "49407").collect()
    token_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert (token_ids == 49407).sum() == 41 and max(
        row.length for row in sequences
    ) <= 512


def test_shard_preserves_all_documents(run):
    shards_df = run("shard", "--by", "source", "--target-bytes", "15000")
    assert set(rows(shards_df, "shard")) == {(0,), (1,)}
    assert shards_df.select("text").distinct().count() == 41
