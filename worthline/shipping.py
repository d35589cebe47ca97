"""Make this package importable in Python tasks, even if it is not installed on the executors."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from worthline.sources.storage import new_scratch_folder, write_file

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_files(files(__package__), __package__):
                archive.writestr(name, source)
        path = f"{new_scratch_folder(spark, __package__)}.zip"
        sc.addPyFile(write_file(spark, path, buffer.getvalue()))
        _shipped_app_ids.add(sc.applicationId)


def _iter_module_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
