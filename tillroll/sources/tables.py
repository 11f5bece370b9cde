"""Parquet tables with atomic overwrites and merges."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit, struct

from tillroll.plans.ranking import first_per_key
from tillroll.plans.sizes import BROADCAST_ROWS, has_hot_key, limit
from tillroll.sources import files, versions

# Column that exposes each row's table version to the combine function. Higher is newer.
VERSION_COLUMN = "table_version"

# Tables up to this size are fully rewritten on every merge.
REWRITE_BYTES = 2**20

CombineFunction = Callable[[DataFrame], DataFrame]


class Table:
    """A table that is overwritten in full. ``sort_by`` orders rows within and across files."""

    def __init__(self, spark: SparkSession, folder: str, sort_by: Sequence[str] = ()):
        self.spark = spark
        self.folder = folder
        self.sort_by = sort_by

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(versions.list_active_versions(self.spark, self.folder))

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.spark.read.parquet(versions.current(self.spark, self.folder))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._publish(df, versions.FULL)

    def _publish(
        self, df: DataFrame, kind: str, version_number: int | None = None
    ) -> None:
        if self.sort_by:
            df = df.orderBy(*self.sort_by)
        with versions.publishing(self.spark, self.folder, kind, version_number) as path:
            df.write.parquet(path)


class MergedTable(Table):
    """A merge-on-read table. ``combine`` reduces existing and incoming rows with the same
    ``keys`` to the current rows; by default it keeps the latest.

    To avoid rewriting a large table for a small update, changes are published as deltas and
    merged on read. Once they reach half the snapshot's size, the rewrite cost is amortized.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        combine: CombineFunction | None = None,
        sort_by: Sequence[str] = (),
        rewrite_bytes: int = REWRITE_BYTES,
    ):
        super().__init__(spark, folder, sort_by)
        self.keys = keys
        self.combine = combine or (
            lambda df: first_per_key(df, keys, [desc(VERSION_COLUMN)])
        )
        self.rewrite_bytes = rewrite_bytes

    def read(self) -> DataFrame:
        """Read the current snapshot with pending deltas applied."""
        active_versions = versions.list_active_versions(self.spark, self.folder)
        return (
            self._apply(*self._stored(active_versions))
            if len(active_versions) > 1
            else super().read()
        )

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``changes_df`` into the table, creating it if needed.

        A stream that is the table's only writer passes its ``batch_id``. It is used as the version
        number, so a batch replayed after a restart is detected and skipped.
        """
        active_versions = versions.list_active_versions(self.spark, self.folder)
        latest_version = active_versions[-1].number if active_versions else -1
        if batch_id == latest_version:
            return
        if batch_id is not None and batch_id < latest_version:
            raise RuntimeError(
                f"{self.folder} is at batch {latest_version} but its stream is at {batch_id}: "
                "the checkpoint was lost or replaced, so rebuild the table in a new folder"
            )
        if self._worth_rewriting(active_versions):
            existing_dfs = self._stored(active_versions)
            kind = versions.FULL
        else:
            existing_dfs, kind = [], versions.CHANGES
        self._publish(
            self._next_version(existing_dfs, changes_df, latest_version + 1),
            kind,
            batch_id,
        )

    def compact(self) -> None:
        """Merge pending deltas into a new snapshot, so that reads are a plain scan."""
        active_versions = versions.list_active_versions(self.spark, self.folder)
        if len(active_versions) > 1:
            self._publish(
                self._apply(*self._stored(active_versions)),
                versions.FULL,
                active_versions[-1].number,
            )

    def _worth_rewriting(self, active_versions: Sequence[versions.Version]) -> bool:
        sizes = [files.size(self.spark, version.path) for version in active_versions]
        return not sizes or sizes[0] <= max(self.rewrite_bytes, 2 * sum(sizes[1:]))

    def _stored(self, active_versions: Sequence[versions.Version]) -> list[DataFrame]:
        """Return one scan for the snapshot and a single scan covering all deltas."""
        paths = [version.path for version in active_versions]
        version_number = versions.extract_version_number(col("_metadata.file_path"))
        scans = (
            self.spark.read.parquet(*group) for group in (paths[:1], paths[1:]) if group
        )
        return [df.withColumn(VERSION_COLUMN, version_number) for df in scans]

    def _next_version(
        self,
        existing_dfs: Sequence[DataFrame],
        changes_df: DataFrame,
        version_number: int,
    ) -> DataFrame:
        """Combine existing rows and incoming changes into the next version.

        A table sorted by key is range-partitioned so that the merge and write share one shuffle.
        That shuffle has no map-side combine, so changes with a hot key are pre-aggregated.
        """
        incoming_df = changes_df.withColumn(VERSION_COLUMN, lit(version_number))
        if list(self.sort_by) != list(self.keys):
            return self._fold([*existing_dfs, incoming_df])
        if has_hot_key(changes_df, self.keys):
            incoming_df = self._fold([incoming_df]).withColumn(
                VERSION_COLUMN, lit(version_number)
            )
        unioned_df = reduce(DataFrame.unionByName, [*existing_dfs, incoming_df])
        return self._fold([unioned_df.repartitionByRange(*self.keys)])

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply changes, broadcasting their keys if few enough to avoid shuffling unchanged rows."""
        if changes_df.count() > limit(self.spark, BROADCAST_ROWS):
            return self._fold([base_df, changes_df])
        changed_keys_df = broadcast(
            changes_df.select(struct(*self.keys).alias("changed"))
        )
        join_condition = reduce(
            and_,
            (
                base_df[key].eqNullSafe(changed_keys_df.changed[key])
                for key in self.keys
            ),
        )
        unchanged_df = base_df.join(changed_keys_df, join_condition, "anti").drop(
            VERSION_COLUMN
        )
        return unchanged_df.unionByName(
            self._fold(
                [base_df.join(changed_keys_df, join_condition, "semi"), changes_df]
            )
        )

    def _fold(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return self.combine(reduce(DataFrame.unionByName, dfs)).drop(VERSION_COLUMN)
