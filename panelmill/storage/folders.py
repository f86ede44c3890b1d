"""File operations on any file system that Spark can access."""

import hashlib
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A thin wrapper around the session's Hadoop FileSystem API, with the operations that stored tables need."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._make_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def data_files(self) -> dict[str, str]:
        """Return the file paths that Spark would read, keyed by a fingerprint of name, size and modification time."""
        files = {}
        pending = [("", self._path)] if self._system.exists(self._path) else []
        while pending:
            prefix, folder = pending.pop()
            for status in self._system.listStatus(folder):
                path = status.getPath().toString()
                name = path.rpartition("/")[2]
                if name.startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending.append((f"{prefix}{name}/", status.getPath()))
                else:
                    metadata = f"{prefix}{name} {status.getLen()} {status.getModificationTime()}"
                    files[hashlib.sha256(metadata.encode()).hexdigest()[:20]] = path
        return files

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._make_path(self._path, f"draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._make_path(self._path, name)
        ):
            raise FileExistsError(
                f"Another writer has created {self._path.toString()}/{name}"
            )
