"""Make the library importable on the executors, for the operators that run Python there."""

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import venuelens
from venuelens.sources import filesystem
from venuelens.sources.workspace import shared_folder

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once per application, unless it was loaded from an archive."""
    package_dir = Path(venuelens.__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Store outside the scratch folder: executors added after its cleanup still fetch the zip.
        path = f"{shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex[:12]}.zip"
        filesystem.create_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
