"""Direct binary file I/O from tasks, on any file system that both Spark and Arrow can access.

An output directory contains ``files/`` and a Parquet table ``manifest/``. Each task attempt writes uniquely named
files, and Spark commits the manifest rows of only one attempt. Orphaned files from a lost executor are never read.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from panelmill.storage.folders import Folder

MANIFEST_DIR = "manifest"
TARGET_FILE_BYTES = 1 << 30


def create_files_dir(spark: SparkSession, output_dir: str) -> str:
    """Create the ``files`` directory for a new output and return its fully qualified URI, as resolved by Spark."""
    if Folder(spark, output_dir).has(f"{MANIFEST_DIR}/_SUCCESS"):
        raise FileExistsError(f"{output_dir} already holds a finished output")
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(f"{output_dir}/files")
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


class RollingWriter:
    """Appends records to a file, rolling over to a new one once it reaches `file_bytes`."""

    def __init__(
        self, folder_uri: str, suffix: str, file_bytes: int = TARGET_FILE_BYTES
    ):
        self._folder_uri = folder_uri
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._uri, self._stream = "", None
        self.sizes: dict[str, int] = {}

    def append(self, record: bytes) -> tuple[str, int]:
        """Write a record and return its file URI and byte offset."""
        if self._stream is None or self.sizes[self._uri] >= self._file_bytes:
            self.close()
            self._uri = f"{self._folder_uri}/{uuid.uuid4().hex}{self._suffix}"
            filesystem, path = fs.FileSystem.from_uri(self._uri)
            self._stream = filesystem.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            )
        offset = self.sizes.get(self._uri, 0)
        self._stream.write(record)
        self.sizes[self._uri] = offset + len(record)
        return self._uri, offset

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self._stream = None
