"""Distribute the package to executors so that their Python workers can import it."""

import io
import uuid
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from ranktide.plans.filesystem import write_small_file
from ranktide.plans.scratch import get_process_dir

_PACKAGE = __name__.partition(".")[0]
_shipped_app_ids: set[str] = set()


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to all current and future executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
    path = f"{get_process_dir(spark)}/{_PACKAGE}-{uuid.uuid4().hex}.zip"
    write_small_file(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)
