"""Decode SDMX observations once and persist them for repeated filtered reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring, when

from panelmill.functions.numbers import parse_year
from panelmill.operators.joins import append_batches, enrich
from panelmill.plans.loads import default_folder
from panelmill.sources import sdmx
from panelmill.sources.tables import LandedTables
from panelmill.storage.versions import VersionLog

# An update that exceeds this many parts compacts all but the first into one.
MAX_PARTS = 32
SUBANNUAL = ("Q", "M")

_FOLDERS = ("in_freq", "in_year")
_SCHEMA = """
    payload_id bigint, series_no int, obs_no int, freq string, area string, code string, time_period string,
    value double, in_freq string, in_year int"""


def _freq_partition_value(freq: Column) -> Column:
    """Map anything but a single uppercase letter to ``other``, so bad input can't create unbounded partitions."""
    return when(freq.rlike(r"\A[A-Z]\z"), freq).otherwise("other")


class DecodedObservations(VersionLog):
    """Parquet table of `sdmx.sdmx_observations`, partitioned by frequency and year and sorted by code and area.

    The table tracks which landed files it has ingested. New files are decoded incrementally into a new part; a full
    rebuild happens only if a file was changed or removed. If no directory is given, all jobs in a Spark application
    share one table.
    """

    def __init__(self, tables: LandedTables, output_dir: str | None = None):
        super().__init__(
            tables.spark, f"{output_dir or default_folder(tables)}/decoded"
        )
        self._tables = tables

    def update(self) -> dict:
        """Ingest newly landed files and return the table's manifest. No rows are read if the input is unchanged."""
        snapshot = self._tables.snapshot()
        manifest = self.current()
        if manifest is None or not snapshot.only_adds_to(manifest["basis"]):
            parts = [self._write(sdmx.sdmx_observations(snapshot.read("sdmx_data")))]
        elif (
            new_payloads := snapshot.added_since(manifest["basis"], "sdmx_data")
        ) is None:
            return manifest
        else:
            parts = [
                *manifest["data"],
                self._write(sdmx.sdmx_observations(new_payloads)),
            ]
        if len(parts) > MAX_PARTS:
            parts = [parts[0], self._write(self._scan(parts[1:]))]
        return self.publish(parts, snapshot.extent("sdmx_data"))

    def read(self) -> DataFrame:
        """Update the table and return all observations."""
        return self._scan(self.update()["data"]).drop(*_FOLDERS)

    def slice(
        self,
        freq: str = sdmx.ANNUAL,
        areas: sdmx.CodeSet | None = None,
        codes: sdmx.CodeSet | None = None,
        years: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Apply `sdmx.filter_sdmx_observations` with partition pruning on frequency and year.

        Filters given as lists of codes are also pushed down to the scan.
        """
        df = self._scan(self.update()["data"]).where(
            col("in_freq") == _freq_partition_value(lit(freq))
        )
        if years is not None:
            df = df.where(col("in_year").between(*years))
        return sdmx.filter_sdmx_observations(
            df.drop(*_FOLDERS), freq, areas, codes, years
        )

    def _write(self, observations: DataFrame) -> str:
        """Write a new part and return its name. Hive-style partition naming lets one scan read any number of parts."""
        part_name = f"part={self.new_data_name()}"
        partition_values = _freq_partition_value(col("freq")), parse_year(
            substring("time_period", 1, 4)
        )
        df = observations.withColumns(
            dict(zip(_FOLDERS, partition_values))
        ).sortWithinPartitions(*_FOLDERS, "code", "area")
        df.write.parquet(self.data_path(part_name), partitionBy=_FOLDERS)
        return part_name

    def _scan(self, parts: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{_SCHEMA}, part string").option(
            "basePath", self.data_path("")
        )
        return reader.parquet(*map(self.data_path, parts)).drop("part")


def sdmx_frequency_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate quarterly and monthly series by year and join the annual values, for validation or gap filling.

    Returns one row per area, code, year and frequency, with ``n_periods``, ``mean_value``, ``last_period``,
    ``last_value`` and ``annual_value`` (null if missing). Only the latest version of each observation is used.
    """
    decoded = DecodedObservations(LandedTables(spark, input_dir), output_dir)
    join_keys = ["area", "code", "year"]
    grouped = sdmx.latest_observations(
        append_batches(list(map(decoded.slice, SUBANNUAL)))
    ).groupBy(*join_keys, "freq")
    rolled_up = grouped.agg(
        expr("count(*) AS n_periods"),
        expr("avg(value) AS mean_value"),
        expr("max(time_period) AS last_period"),
        expr("max_by(value, time_period) AS last_value"),
    )
    annual = sdmx.latest_observations(decoded.slice()).withColumnRenamed(
        "value", "annual_value"
    )
    return enrich(rolled_up, annual, join_keys, ["annual_value"])
