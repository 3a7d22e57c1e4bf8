"""Distribute this package to the executors so their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wardledger.sources.files import absolute_path, join_path, write_bytes
from wardledger.sources.scratch import new_folder

_SHIPPING_LOCK = threading.Lock()
_SHIPPED_APPLICATIONS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application.

    No-op if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc.applicationId in _SHIPPED_APPLICATIONS or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        archive_path = join_path(
            new_folder(spark, "code"), f"{package_dir.name}-modules.zip"
        )
        write_bytes(spark, archive_path, zip_buffer.getvalue())
        sc.addPyFile(absolute_path(spark, archive_path))
        _SHIPPED_APPLICATIONS.add(sc.applicationId)
