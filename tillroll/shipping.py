"""Distribute this package so the executors' Python workers can import it."""

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillroll.sources import files
from tillroll.sources.scratch import create_scratch_dir

_PACKAGE = Path(__file__).parent
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to all current and future executors, once per application.

    Skip a package imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        path = files.join(
            create_scratch_dir(spark, "code"), f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, path, _build_package_archive())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
