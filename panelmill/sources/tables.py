"""Schemas and readers for the tables in the landing zone."""

import re
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelmill.storage.folders import Folder

RESPONSE_SCHEMA = "payload_id bigint, fetched_at timestamp, request string, body string"

SCHEMAS = {
    "wb_sources": RESPONSE_SCHEMA,
    "wb_indicators": RESPONSE_SCHEMA,
    "wb_countries": RESPONSE_SCHEMA,
    "sdmx_structure": RESPONSE_SCHEMA,
    "sdmx_codes": RESPONSE_SCHEMA,
    "sdmx_areas": RESPONSE_SCHEMA,
    "sdmx_data": RESPONSE_SCHEMA,
    "wb_observations": """
        record_id bigint, fetched_at timestamp, indicator_id string, country struct<id: string, value: string>,
        obs_date string, obs_value double""",
    "country_shapes": "shape_id bigint, iso_a3 string, shape_name string, continent string, geometry_wkb binary",
    "panel_archive": """
        row_id bigint, country_name string, obs_year int, income_group string,
        account_pct double, account_rural_pct double, institution_pct double, no_account_pct double,
        internet_pct double, internet_rural_pct double, cheque_pct double,
        atms double, branches double, deposits double, loans double, gdp_per_capita double""",
    "csv_exports": "file_id bigint, file_name string, body string",
}

# The fact tables, which hold observations. The others list datasets, indicators and areas.
FEEDS = ("wb_observations", "sdmx_data")


@dataclass(frozen=True)
class LandedTables:
    """A landing folder that stores each table as ``NAME.parquet``, either a single file or a folder of files."""

    spark: SparkSession
    folder: str
    cutoff: datetime | None = None

    def as_of(self, cutoff: datetime) -> "LandedTables":
        """Return a copy whose feeds include only the rows fetched before the cutoff."""
        return replace(self, cutoff=cutoff)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids a schema inference job."""
        return self._before_cutoff(
            name, self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a file stream."""
        path = self._path(name)
        if Folder(self.spark, path).is_file():
            # A file stream requires a folder or a glob, so use a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return self._before_cutoff(name, reader.parquet(path))

    def snapshot(self) -> "Snapshot":
        return Snapshot(self.spark, self.folder, self.cutoff)

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _before_cutoff(self, name: str, df: DataFrame) -> DataFrame:
        if self.cutoff is None or name not in FEEDS:
            return df
        return df.where(col("fetched_at") < lit(self.cutoff))


@dataclass(frozen=True)
class Snapshot(LandedTables):
    """Landed tables with cached file listings, so that a job reads exactly the files that it reports."""

    _listings: dict[str, dict[str, str]] = field(default_factory=dict, compare=False)

    def read(self, name: str) -> DataFrame:
        return self._rows(name, list(self._files(name).values()) or [self._path(name)])

    def extent(self, *names: str) -> dict:
        """Return the cutoff and the named tables' file fingerprints as a JSON-serializable dict. No rows are read."""
        cutoff = self.cutoff and self.cutoff.timestamp()
        return {
            "cutoff": cutoff,
            "files": {name: sorted(self._files(name)) for name in names},
        }

    def only_adds_to(self, extent: dict, *names: str) -> bool:
        """Return whether the feeds were only appended to since an earlier `extent`, and its other tables are unchanged.

        Pass `names` to check only some of its tables.
        """
        current = self.extent(*(names or extent["files"]))
        cutoff_ok = (
            current["cutoff"] is None
            or extent["cutoff"] is not None
            and extent["cutoff"] <= current["cutoff"]
        )
        return cutoff_ok and all(
            (
                set(extent["files"][name]) <= set(files)
                if name in FEEDS
                else extent["files"][name] == files
            )
            for name, files in current["files"].items()
        )

    def added_since(self, extent: dict, name: str) -> DataFrame | None:
        """Return the rows added to a feed since an earlier `extent`, or None if no file can contain any."""
        processed = set(extent["files"][name])
        old_paths = [
            path
            for fingerprint, path in self._files(name).items()
            if fingerprint in processed
        ]
        new_paths = [
            path
            for fingerprint, path in self._files(name).items()
            if fingerprint not in processed
        ]
        increments = [self._rows(name, new_paths)] if new_paths else []
        if old_paths and extent["cutoff"] not in (None, self.extent()["cutoff"]):
            increments.append(
                self._rows(name, old_paths).where(
                    col("fetched_at") >= datetime.fromtimestamp(extent["cutoff"], UTC)
                )
            )
        return reduce(DataFrame.union, increments) if increments else None

    def _files(self, name: str) -> dict[str, str]:
        if name not in self._listings:
            self._listings.setdefault(
                name, Folder(self.spark, self._path(name)).data_files()
            )
        return self._listings[name]

    def _rows(self, name: str, paths: list[str]) -> DataFrame:
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        return self._before_cutoff(
            name, self.spark.read.schema(SCHEMAS[name]).parquet(*escaped_paths)
        )
