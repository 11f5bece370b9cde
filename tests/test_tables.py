import re
import sys
from pathlib import Path
from types import SimpleNamespace
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, raise_error, udf

from tests.support import assert_same_rows, get_executed_plan, make_df, rows
from tillroll.shipping import ship_package
from tillroll.sources import scratch, store, versions
from tillroll.sources.outputs import publish, read_output
from tillroll.sources.tables import MergedTable


def entries(spark, *pairs):
    return make_df(spark, "key long, value string", pairs).coalesce(1)


def make_large_table(spark, path):
    table = MergedTable(spark, str(path), ["key"], rewrite_bytes=0)
    table.replace(spark.range(5000).select("id", md5(F.hex("id"))).toDF("key", "value"))
    return table


def get_version_kinds(table):
    return [
        version.kind
        for version in versions.list_active_versions(table.spark, table.folder)
    ]


def session_rows(spark, records):
    return make_df(
        spark, "row_key string, load_seq long, session_id string", records
    ).coalesce(2)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during the test."""
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        captured_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_dfs


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), ["key"])
    table.replace(entries(spark, (1, "old"), (2, "old")))
    failing_df = spark.range(4).select("id", raise_error("disk full").cast("string"))
    for write in (table.replace, table.merge):
        with pytest.raises(PySparkException, match="disk full"):
            write(failing_df.toDF("key", "value"))
        assert dict(rows(table.read())) == {1: "old", 2: "old"}

    table.merge(entries(spark, (2, "new"), (None, "new")))
    assert dict(rows(table.read())) == {1: "old", 2: "new", None: "new"}


def test_small_merge_does_not_rewrite_large_table(spark, tmp_path):
    table = make_large_table(spark, tmp_path)
    table.merge(entries(spark, (1, "first"), (-1, "first")))
    table.merge(entries(spark, (1, "second")))
    assert get_version_kinds(table) == ["full", "changes", "changes"]
    merged = dict(rows(table.read()))
    assert (len(merged), merged[-1], merged[1]) == (5001, "first", "second")

    table.compact()
    assert get_version_kinds(table) == ["full"]
    assert dict(rows(table.read())) == merged
    assert len(versions.list_superseded_paths(spark, table.folder)) == 3


def test_unchanged_rows_are_not_shuffled_after_small_merge(spark, scattered, tmp_path):
    table = make_large_table(spark, tmp_path)
    table.merge(entries(spark, (1, "new"), (None, "new")))
    plan = get_executed_plan(table.read())
    unchanged_plan, changed_plan = plan.split("WindowGroupLimit", 1)
    assert (
        "LeftAnti" in unchanged_plan
        and "Exchange hashpartitioning" not in unchanged_plan
    )
    assert re.search(
        r"(?s)Exchange hashpartitioning.*BroadcastHashJoin.*LeftSemi", changed_plan
    )

    no_broadcast_df = MergedTable(scattered, table.folder, ["key"]).read()
    assert "Broadcast" not in get_executed_plan(no_broadcast_df)
    assert dict(rows(no_broadcast_df)) == dict(rows(table.read()))


def test_merge_compacts_when_changes_exceed_half_the_table_size(spark, tmp_path):
    table = make_large_table(spark, tmp_path)
    table.merge(table.read().withColumn("value", md5("value")))
    table.merge(entries(spark, (1, "last")))
    assert get_version_kinds(table) == ["full"]
    assert dict(rows(table.read()))[1] == "last"


def test_session_store_merge_shuffles_and_sorts_once(spark, tmp_path, written):
    table = store.session_table(spark, str(tmp_path))
    table.rewrite_bytes = 0
    for num_rows in (5000, 5000, 10):
        table.merge(session_rows(spark, [(f"k{n}", 1, "s") for n in range(num_rows)]))
    published = versions.list_published_versions(spark, table.folder)
    assert [version.kind for version in published] == ["full", "changes", "full"]
    plan_nodes = [
        re.findall(r"Exchange \w+|Sort\b", get_executed_plan(df)) for df in written
    ]
    assert plan_nodes == 3 * [["Sort", "Exchange rangepartitioning"]]


def test_skewed_session_key_is_partially_deduplicated_before_shuffle(
    scattered, tmp_path, written
):
    table = store.session_table(scattered, str(tmp_path))
    table.merge(
        session_rows(scattered, [(f"k{n % 5 and n}", n, "s") for n in range(1000)])
    )
    pre_shuffle_plan = get_executed_plan(written[0]).rsplit("Exchange", 1)[1]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)
    stored = dict(rows(table.read(), "row_key load_seq"))
    assert (len(stored), stored["k0"]) == (801, 995)


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_session_store_stays_sorted_by_key_after_edge_case_merges(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    unchanged_rows = [(f"k{n}", n, "kept") for n in range(20)]
    initial = [
        (None, 1, "old"),
        ("", 5, "kept"),
        ("tie", 1, "old"),
        ("unnumbered", None, "old"),
    ]
    updates = [
        (None, 2, None),
        ("", 4, "late"),
        ("tie", 1, "new"),
        ("unnumbered", None, "new"),
    ]
    table = store.session_table(spark, str(tmp_path))
    for records in ([], initial + unchanged_rows, updates * 3, []):
        table.merge(session_rows(spark, records))
    expected = [(None, 2, None), ("", 5, "kept"), *sorted(unchanged_rows), *updates[2:]]
    assert_same_rows(rows(table.read()), expected)
    part_files = sorted(tmp_path.glob("sessions/v000003-*/*.parquet"))
    stored_keys = [
        key for path in part_files for key in pq.read_table(path)["row_key"].to_pylist()
    ]
    assert stored_keys == [key for key, _, _ in expected]


def test_replayed_batch_is_skipped(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), ["key"])
    for batch_id, value in [(0, "a"), (1, "b"), (1, "replayed")]:
        table.merge(entries(spark, (1, value)), batch_id)
    assert rows(table.read()) == [(1, "b")]


def test_merge_rejects_batch_id_reset_after_checkpoint_loss(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), ["key"])
    table.merge(entries(spark, (1, "a")), batch_id=5)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        table.merge(entries(spark, (1, "again")), batch_id=0)


def test_run_outputs_are_published_atomically(spark, tmp_path):
    output_dir = str(tmp_path / "reports")
    with pytest.raises(FileNotFoundError):
        read_output(spark, output_dir, "report")
    with publish(spark, output_dir) as output:
        output.write("report", entries(spark, (1, "complete run")))
    with pytest.raises(InterruptedError), publish(spark, output_dir) as output:
        output.write("report", entries(spark, (1, "stopped run")))
        raise InterruptedError
    assert rows(read_output(spark, output_dir, "report")) == [(1, "complete run")]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    df = scratch.materialize(entries(spark, (1, "a")), "example")
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in path for path in df.inputFiles()
    )
    with scratch.passing_folder(spark, "example") as temp_dir:
        assert Path(temp_dir).is_dir()
    assert not Path(temp_dir).exists()
    assert rows(df) == [(1, "a")]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer("doubling")
    df = entries(spark, (1, "a"))
    for _ in range(3):
        df = checkpointer.store(df.withColumn("key", col("key") * 2))
    assert rows(df) == [(8, "a")]
    assert (
        len(list(Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY)).glob("doubling-*")))
        == 1
    )


def test_package_is_shipped_to_executors_as_single_archive(spark):
    ship_package(spark)
    ship_package(spark.newSession())
    [archive] = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY)).glob("code-*/*.zip")
    assert "tillroll/operators/stock.py" in ZipFile(archive).namelist()
    sys_path_udf = udf(lambda: ":".join(sys.path))
    assert archive.name in spark.range(1).select(sys_path_udf()).first()[0]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
