"""Distribution of this package to Python workers on executors that don't have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import panelmill
from panelmill.runtime.scratch import new_folder

_ship_lock = threading.Lock()
_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to executors once per application. A zipped package is assumed to be shipped already."""
    sc = spark.sparkContext
    package_dir = Path(panelmill.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{new_folder(spark, 'code')}/panelmill-source.zip"
        )
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        stream = fs.create(path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(path).toUri().toString())
        _shipped_applications.add(sc.applicationId)
