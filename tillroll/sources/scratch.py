"""Intermediate results kept on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    path = _generate_scratch_path(spark, label)
    files.create_temporary_folder(spark, path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch directory that is deleted after the block, for long-running applications."""
    path = _generate_scratch_path(spark, label)
    cleanup = files.create_temporary_folder(spark, path)
    try:
        yield path
    finally:
        cleanup()


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path and return a DataFrame backed by the written files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, for results that are read more than once."""
    return write_parquet(
        df, files.join(create_scratch_dir(df.sparkSession, label), "rows")
    )


class IterationCheckpointer:
    """Like ``materialize``, for iterative algorithms: each checkpoint deletes the previous one."""

    def __init__(self, label: str):
        self._label = label
        self._discard_previous: Callable[[], None] = lambda: None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, which may depend on the previous iteration, and read it back."""
        path = _generate_scratch_path(df.sparkSession, self._label)
        cleanup = files.create_temporary_folder(df.sparkSession, path)
        checkpointed_df = write_parquet(df, files.join(path, "rows"))
        self._discard_previous()
        self._discard_previous = cleanup
        return checkpointed_df


def _generate_scratch_path(spark: SparkSession, label: str) -> str:
    return files.join(get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
