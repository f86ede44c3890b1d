"""A commit log that separates complete output from the partial writes of interrupted jobs.

A stored table has this directory layout::

    data/<random name>/      one immutable directory per write
    versions/<number>.json   one manifest per commit, listing the data directories that make up the table

Readers use the latest manifest. An interrupted job leaves data that no manifest references, so it is never read.
A table is replaced by committing the next manifest, so the old version stays intact until the new one is complete.
A table supports one writer at a time.
"""

import json
import threading
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from panelmill.storage.folders import Folder

_publish_lock = threading.Lock()


class VersionLog:
    """The sequentially numbered manifests of a stored table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._notes = Folder(spark, f"{self.path}/versions")

    def latest_number(self) -> int:
        """Return the number of commits. Versions are contiguous, so an exponential search needs few probes."""
        upper_bound = 1
        while self._notes.has(f"{upper_bound}.json"):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not self._notes.has(f"{n}.json"),
        )
        return first_missing - 1

    def current(self) -> dict | None:
        """Return the latest manifest, or None if no write has been committed."""
        version = self.latest_number()
        return json.loads(self._notes.read_text(f"{version}.json")) if version else None

    def required(self) -> dict:
        """Return the latest manifest, raising FileNotFoundError if there is none."""
        manifest = self.current()
        if manifest is None:
            raise FileNotFoundError(f"No complete table is stored at {self.path}")
        return manifest

    def current_for(self, basis: object) -> dict | None:
        """Return the latest manifest if its data was built from `basis`: any JSON value, such as the job's settings."""
        manifest = self.current()
        return (
            manifest
            if manifest and manifest["basis"] == json.loads(json.dumps(basis))
            else None
        )

    def data_path(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    @staticmethod
    def new_data_name() -> str:
        return uuid.uuid4().hex

    def publish(
        self, data: list[str], basis: object = None, **metadata: object
    ) -> dict:
        """Commit the named data directories as the table's next version and return its manifest."""
        manifest = {"data": data, "basis": basis, **metadata}
        with _publish_lock:
            self._notes.create_text(
                f"{self.latest_number() + 1}.json", json.dumps(manifest, indent=1)
            )
        return manifest

    def unused_data(self) -> list[str]:
        """Return the paths of superseded and uncommitted data, which are safe to delete while no job is running."""
        referenced = (self.current() or {"data": []})["data"]
        data_names = Folder(self.spark, f"{self.path}/data").names()
        return [self.data_path(name) for name in data_names if name not in referenced]
