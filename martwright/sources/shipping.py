"""Distribute this library to Python workers on clusters where it is not installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from martwright.sources.files import Folder
from martwright.sources.scratch import get_scratch_root

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "martwright-code.zip"
_SHIPPING_LOCK = Lock()


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application.

    Skipped when running from an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            scratch_root = Folder(spark, get_scratch_root(spark))
            archive_dir = scratch_root.claim("martwright-code-")
            scratch_root.write_bytes(f"{archive_dir}/{_ARCHIVE_NAME}", _build_archive())
            scratch_root.remove(archive_dir, at_exit=True)
            sc.addPyFile(scratch_root / f"{archive_dir}/{_ARCHIVE_NAME}")
