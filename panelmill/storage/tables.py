"""Tables that are overwritten in full: Parquet for results, CSV with headers for wide panels."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelmill.operators.columns import project_columns
from panelmill.operators.panel import Indicator, Panel
from panelmill.storage.csv_files import read_panel, write_panel
from panelmill.storage.folders import Folder
from panelmill.storage.versions import VersionLog


class StoredTable(VersionLog):
    """A versioned Parquet table. A DataFrame read from it is a snapshot, unaffected by later writes."""

    def write(
        self, df: DataFrame, basis: object = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the new version."""
        name = self.new_data_name()
        df.write.parquet(self.data_path(name), partitionBy=list(partition_by) or None)
        return self._rows(self.publish([name], basis, schema=df.schema.jsonValue()))

    def read(self) -> DataFrame:
        return self._rows(self.required())

    def find(self, basis: object = None) -> DataFrame | None:
        """Return the latest committed version if it was built from `basis`, otherwise None."""
        manifest = self.current_for(basis)
        return manifest and self._rows(manifest)

    def location(self) -> str:
        """Return the current version's data directory, for external tools to read."""
        return self.data_path(self.required()["data"][0])

    def _rows(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        df = self.spark.read.schema(schema).parquet(self.data_path(manifest["data"][0]))
        # Spark moves partition columns to the end, so restore the original column order.
        return df if df.columns == schema.names else project_columns(df, schema.names)


@dataclass(frozen=True)
class PanelSnapshot:
    """One version of a `StoredPanel`. Later writes don't affect it.

    Attributes:
        path: The stored panel's root directory.
        folders: Each year's partition directory relative to `path`, or a single ``all`` entry if there are no years.
        origin: Lineage metadata that the writer recorded about the panel's inputs.
    """

    spark: SparkSession
    path: str
    folders: dict[str, str]
    ids: StructType
    indicators: tuple[Indicator, ...]
    origin: dict | None

    def panel(self, years: Collection[int] | None = None) -> Panel:
        """Read the panel. If `years` is given, only those partitions are opened."""
        paths = [
            f"{self.path}/{name}"
            for year, name in self.folders.items()
            if years is None or int(year) in years
        ]
        return read_panel(self.spark, paths, self.ids, self.indicators)


class StoredPanel(VersionLog):
    """A wide panel stored as CSV, partitioned by ``year``, with the original indicator names as headers."""

    def write(
        self, panel: Panel, origin: dict | None = None, keep_other_years: bool = False
    ) -> PanelSnapshot:
        """Overwrite the stored panel, or with `keep_other_years` only the year partitions present in `panel`."""
        name = self.new_data_name()
        write_panel(panel, self.data_path(name))
        partition_dirs = [
            entry
            for entry in Folder(self.spark, self.data_path(name)).names()
            if "=" in entry
        ]
        folders = {
            entry.partition("=")[2]: f"data/{name}/{entry}" for entry in partition_dirs
        }
        if "year" not in panel.id_columns:
            folders = {"all": f"data/{name}"}
        ids = StructType([panel.frame.schema[column] for column in panel.id_columns])
        existing = self.files().folders if keep_other_years else {}
        return self._publish(
            PanelSnapshot(
                self.spark, self.path, existing | folders, ids, panel.indicators, origin
            )
        )

    def confirm(self, origin: dict) -> PanelSnapshot:
        """Record that the existing files are up to date with newer inputs, without rewriting them."""
        return self._publish(replace(self.files(), origin=origin))

    def files(self) -> PanelSnapshot:
        return self._files(self.required())

    def find(self) -> PanelSnapshot | None:
        """Return the latest snapshot, or None if no write has been committed."""
        manifest = self.current()
        return manifest and self._files(manifest)

    def _publish(self, snapshot: PanelSnapshot) -> PanelSnapshot:
        data_names = sorted(
            {folder.split("/")[1] for folder in snapshot.folders.values()}
        )
        schema_metadata = {
            "ids": snapshot.ids.jsonValue(),
            "indicators": list(map(astuple, snapshot.indicators)),
        }
        self.publish(
            data_names, snapshot.origin, folders=snapshot.folders, **schema_metadata
        )
        return snapshot

    def _files(self, manifest: dict) -> PanelSnapshot:
        indicators = tuple(Indicator(*fields) for fields in manifest["indicators"])
        return PanelSnapshot(
            self.spark,
            self.path,
            manifest["folders"],
            StructType.fromJson(manifest["ids"]),
            indicators,
            manifest["basis"],
        )


def materialize(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], basis: object = None
) -> DataFrame:
    """Read the table at `path`, first building and writing it unless its latest version matches `basis`."""
    table = StoredTable(spark, path)
    stored = table.find(basis)
    return table.write(build(), basis) if stored is None else stored
