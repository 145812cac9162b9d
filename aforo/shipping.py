"""Distribute this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from aforo.sinks.files import Location
from aforo.sinks.scratch import scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parent

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors via shared storage, once per application.

    No-op when the package runs from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                entry_name = source_file.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(entry_name, source_file.read_bytes())
        zip_path = Location(spark, f"{scratch_path(spark, 'sources')}.zip")
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(str(zip_path))
        _shipped_app_ids.add(sc.applicationId)
