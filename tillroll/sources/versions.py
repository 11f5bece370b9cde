"""Atomic versioned publishing: write a new directory, then add a commit marker.

Readers only see committed directories, so an interrupted run leaves the previous result intact,
and a rerun never mixes its files with older ones. Nothing is renamed or overwritten, which also
suits object stores. Only one writer at a time may publish to a directory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, substr, substring_index

from tillroll.sources import files

FULL = "full"
CHANGES = "changes"
_COMMIT_MARKER = "_COMPLETE"


class Version(NamedTuple):
    """A published directory: a snapshot (``FULL``) or a delta (``CHANGES``) on earlier versions."""

    number: int
    kind: str
    path: str


def list_published_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all committed versions, oldest first."""
    versions = []
    for marker in files.glob_entries(spark, folder, f"v*-*-*/{_COMMIT_MARKER}"):
        path = marker.path.rsplit("/", 1)[0]
        number, kind, _ = path.rsplit("/v", 1)[1].split("-")
        versions.append(Version(int(number), kind, path))
    return sorted(versions, key=lambda version: (version.number, version.kind == FULL))


def extract_version_number(file_path: Column) -> Column:
    """Extract the version number from the name of a file's parent directory."""
    folder_and_file = substring_index(file_path, "/", -2)
    return substr(substring_index(folder_and_file, "-", 1), lit(2)).cast("long")


def list_active_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the latest snapshot and subsequent deltas, or an empty list if nothing is published."""
    versions = list_published_versions(spark, folder)
    snapshot_indices = [i for i, version in enumerate(versions) if version.kind == FULL]
    return versions[snapshot_indices[-1] :] if snapshot_indices else []


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List paths that new readers no longer need. Deleting them is left to a retention policy."""
    active_versions = list_active_versions(spark, folder)
    return [
        version.path
        for version in list_published_versions(spark, folder)
        if version not in active_versions
    ]


def current(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest snapshot."""
    versions = list_active_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return versions[0].path


@contextmanager
def publishing(
    spark: SparkSession, folder: str, kind: str = FULL, number: int | None = None
) -> Iterator[str]:
    """Yield a new version path to write to, and commit it if the block succeeds."""
    if number is None:
        number = (
            max(
                (version.number for version in list_published_versions(spark, folder)),
                default=-1,
            )
            + 1
        )
    path = files.join(folder, f"v{number:06d}-{kind}-{uuid.uuid4().hex[:8]}")
    yield path
    files.create_marker(spark, files.join(path, _COMMIT_MARKER))
