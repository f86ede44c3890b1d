"""Load landed responses into the stored survey panel, supply panel and cross-section."""

import hashlib
import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from panelmill.operators.joins import append_batches
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import Panel
from panelmill.operators.ranking import batch_keys, number_rows
from panelmill.plans.conform import Sources, clean_panel
from panelmill.runtime.scratch import application_folder
from panelmill.runtime.threads import run_concurrently
from panelmill.settings import Scope
from panelmill.sources import csv_exports, paged
from panelmill.sources.observations import current_cells, yearly_records
from panelmill.sources.tables import LandedTables
from panelmill.storage.csv_files import read_csv_lines
from panelmill.storage.tables import PanelSnapshot, StoredPanel, StoredTable

# Scope fields that each stage's content depends on.
_SUPPLY_SCOPE = (
    "supply_years",
    "supply_phrases",
    "indicator_list",
    "area_list",
    "supply_dataset",
    "keep_singletons",
)
STAGES = {
    "survey": ("survey_name",),
    "supply": _SUPPLY_SCOPE,
    "clean": ("survey_name", *_SUPPLY_SCOPE, "year", "gdp_indicator_id"),
}
# Landed input tables for each stage.
_SURVEY_INPUTS = ("wb_sources", "wb_indicators", "wb_observations")
_SUPPLY_INPUTS = ("sdmx_codes", "sdmx_areas", "sdmx_data")
STAGE_INPUTS = {
    "survey": _SURVEY_INPUTS,
    "supply": _SUPPLY_INPUTS,
    "clean": (*_SURVEY_INPUTS, *_SUPPLY_INPUTS, "wb_countries"),
}
# Entity key column of each source panel.
PANEL_ENTITIES = {"survey": "country_name", "supply": "area"}

REQUEST_BATCHES = 25


class Loader:
    """Builds the three stored stages of a study and resumes interrupted runs.

    With an explicit folder, a complete stage is reused without checking its sources; `refresh_cross_section` ingests
    newer data. Otherwise, jobs in a Spark application share each stage as long as its input files are unchanged.

    Attributes:
        tables: The landed tables, each snapshotted on first access by this loader.
        own_folder: Output folder for everything that depends on the supply side. A scope without singletons uses a
            subfolder, so both variants can coexist and share the survey and GDP data.
        stages: The stored panels by name.
        actions: The action taken for each stage: ``built``, ``reused`` or, if not needed, ``skipped``.
    """

    def __init__(
        self, tables: LandedTables, folder: str | None = None, scope: Scope = Scope()
    ):
        self.tables = tables.snapshot()
        self.sources = Sources(self.tables, scope)
        self.folder = str(folder or default_folder(tables))
        self.own_folder = (
            self.folder
            if scope.keep_singletons
            else f"{self.folder}/without_singletons"
        )
        base_dirs = dict.fromkeys(STAGES, self.own_folder) | {"survey": self.folder}
        self.stages = {
            name: StoredPanel(tables.spark, f"{base_dir}/stages/{name}")
            for name, base_dir in base_dirs.items()
        }
        self.actions = dict.fromkeys(STAGES, "skipped")
        self._follows_inputs = not folder

    def survey_panel(self, years: Collection[int] | None = None) -> Panel:
        return self._stored("survey").panel(years)

    def supply_panel(self, years: Collection[int] | None = None) -> Panel:
        return self._stored("supply").panel(years)

    def cross_section(self) -> Panel:
        return self.load().panel()

    def load(self) -> PanelSnapshot:
        """Return the cross-section snapshot, building it if needed. Reusing it skips the other two stages."""
        return self._stored("clean")

    def find(self, name: str, even_outdated: bool = False) -> PanelSnapshot | None:
        """Return a stage's snapshot if it is complete and was either imported or built for this scope, else None.

        A cross-section is outdated once one of its upstream panels has been replaced.
        """
        snapshot = self.stages[name].find()
        if snapshot is None or snapshot.origin["is_adopted"]:
            return snapshot
        is_current = (
            self._panel_versions(name).items() <= snapshot.origin["panels"].items()
        )
        if self._follows_inputs:
            is_current &= snapshot.origin["inputs"] == self.tables.extent(
                *STAGE_INPUTS[name]
            )
        return (
            snapshot
            if snapshot.origin["scope"] == self._scope_of(name)
            and (is_current or even_outdated)
            else None
        )

    def origin(self, name: str, is_adopted: bool = False) -> dict:
        """Return the current lineage metadata to store with a stage."""
        return {
            "is_adopted": is_adopted,
            "scope": self._scope_of(name),
            "panels": self._panel_versions(name),
            "inputs": self.tables.extent(*STAGE_INPUTS[name]),
        }

    def build(self, name: str) -> PanelSnapshot:
        """Build a stage even if a stored version exists."""
        builders = {
            "survey": self.sources.survey_panel,
            "supply": lambda: self.sources.supply_panel(
                self.sources.scope.supply_years
            ),
            "clean": self.build_cross_section,
        }
        snapshot = self.stages[name].write(builders[name](), self.origin(name))
        self.actions[name] = "built"
        return snapshot

    def build_cross_section(self, only: Lookup | None = None) -> Panel:
        """Run `clean_panel` on both panels' study-year partitions, optionally limited to the countries in `only`."""
        year = self.sources.scope.year
        survey, supply, countries, gdp = run_concurrently(
            self.tables.spark,
            lambda: self.survey_panel([year]),
            lambda: self.supply_panel([year]),
            lambda: self.sources.countries,
            self.gdp,
        )
        return clean_panel(survey, supply, countries, gdp, year, only)

    def gdp(self) -> DataFrame:
        """Return `Sources.gdp` for the study year, storing the latest records so new ones can be merged incrementally."""
        scope = self.sources.scope
        table = StoredTable(self.tables.spark, f"{self.folder}/stages/gdp")
        lineage = {
            "scope": [scope.gdp_indicator_id, scope.year],
            "inputs": self.tables.extent("wb_observations"),
        }
        prev_lineage = (table.current() or {}).get("basis")

        def merge_latest(
            observations: DataFrame, *existing_cells: DataFrame
        ) -> DataFrame:
            records = yearly_records(
                observations.where(col("indicator_id") == scope.gdp_indicator_id),
                scope.year,
            )
            return current_cells(append_batches([records, *existing_cells]))

        if (
            prev_lineage
            and prev_lineage["scope"] == lineage["scope"]
            and self.tables.only_adds_to(prev_lineage["inputs"])
        ):
            new_records = self.tables.added_since(
                prev_lineage["inputs"], "wb_observations"
            )
            cells = (
                table.read()
                if new_records is None
                else table.write(merge_latest(new_records, table.read()), lineage)
            )
        else:
            cells = table.write(merge_latest(self.sources.records()), lineage)
        return cells.selectExpr("country_name", "year", "value AS gdp_per_capita")

    def adopt(self, name: str, csv_path: str) -> PanelSnapshot:
        """Import external wide-format CSV files as a stage, superseding the data landed so far."""
        return self.adopt_lines(name, read_csv_lines(self.tables.spark, csv_path))

    def adopt_lines(self, name: str, lines: DataFrame) -> PanelSnapshot:
        """Import CSV lines as a stage, using each file's own header. An imported stage is valid for any scope.

        Invalid lines are written to the ``quarantine/<name>`` table. Lines with too few fields are kept and
        reported in ``short_lines/<name>``.
        """
        if name != "clean" and self.find("clean"):
            raise ValueError(
                f"{self.folder} already has a cross-section, which wasn't made from the adopted panel"
            )
        validated_lines = csv_exports.checkpoint_validated_lines(
            csv_exports.validate_lines(lines, needs_entity=name != "clean")
        )
        if name == "clean":
            panel = csv_exports.cross_section_of(
                validated_lines, self.sources.scope.year
            )
        else:
            panel = csv_exports.build_panel(
                validated_lines, PANEL_ENTITIES[name], lit(name)
            )

        def write_flagged_lines(table: str, condition: str) -> None:
            flagged_lines = validated_lines.where(condition).selectExpr(
                "file_id", "line_no", "nvl(reason, 'short') AS reason", "line"
            )
            StoredTable(self.tables.spark, f"{self.folder}/{table}/{name}").write(
                flagged_lines
            )

        run_concurrently(
            self.tables.spark,
            lambda: write_flagged_lines("quarantine", "reason IS NOT NULL"),
            lambda: write_flagged_lines("short_lines", "reason IS NULL AND is_short"),
        )
        return self.stages[name].write(panel, self.origin(name, is_adopted=True))

    def report(self) -> DataFrame:
        """Return the ``action`` taken and the non-empty cell count for each stored ``stage``."""
        counts = []
        for name in STAGES:
            if snapshot := self.find(name):
                stage_columns = [
                    lit(name).alias("stage"),
                    lit(self.actions[name]).alias("action"),
                ]
                counts.append(
                    snapshot.panel()
                    .values()
                    .select(*stage_columns, count("*").alias("n_cells"))
                )
        return append_batches(counts)

    def _stored(self, name: str) -> PanelSnapshot:
        snapshot = self.find(name)
        if snapshot is not None and self.actions[name] == "skipped":
            self.actions[name] = "reused"
        return snapshot or self.build(name)

    def _scope_of(self, name: str) -> dict:
        return json.loads(
            json.dumps(
                {field: getattr(self.sources.scope, field) for field in STAGES[name]}
            )
        )

    def _panel_versions(self, name: str) -> dict:
        snapshots = {
            panel: self.stages[panel].find()
            for panel in PANEL_ENTITIES
            if name == "clean"
        }
        return {
            panel: snapshot.folders for panel, snapshot in snapshots.items() if snapshot
        }


def default_folder(tables: LandedTables) -> str:
    """Return the default folder for data derived from these tables, shared by all jobs in a Spark application."""
    cache_key = json.dumps([str(tables.folder), str(tables.cutoff)])
    return application_folder(
        tables.spark, f"study-{hashlib.sha256(cache_key.encode()).hexdigest()[:24]}"
    )


def country_dimension_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the country dimension with the latest record per name, excluding aggregates (rows with no capital)."""
    return paged.wb_countries(LandedTables(spark, input_dir).read("wb_countries"))


def survey_catalog_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the household survey indicators with their latest names, numbered in order of first appearance."""
    numbered_catalog, _ = number_rows(
        Sources(LandedTables(spark, input_dir)).catalog(), ["first_seen"]
    )
    return numbered_catalog.selectExpr(
        "indicator_id", "source_id", "indicator", "int(row_no) AS ordinal"
    )


def gdp_snapshot_load(
    spark: SparkSession, input_dir: str, year: int = Scope.year
) -> DataFrame:
    """Load each country's latest GDP per capita for the year (the study's label). Withdrawn values are null."""
    return Sources(LandedTables(spark, input_dir)).gdp(year).drop("year")


def supply_indicator_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the supply-side indicators whose description contains a configured search phrase (case-insensitive)."""
    return Sources(LandedTables(spark, input_dir)).supply_indicators()


def supply_request_batches(
    spark: SparkSession,
    input_dir: str,
    n_batches: int = REQUEST_BATCHES,
    max_areas: int | None = None,
) -> DataFrame:
    """Split the supply-side download into balanced batches of areas, each requesting all matched indicators."""
    sources = Sources(LandedTables(spark, input_dir))
    areas, indicators = run_concurrently(
        spark,
        lambda: batch_keys(
            sources.supply_areas(),
            "code",
            ["first_seen"],
            n_batches,
            max_keys=max_areas,
        ),
        lambda: batch_keys(sources.supply_indicators(), "code", ["ordinal"], 1),
    )
    indicator_keys = coalesce(indicators.agg(F.max("keys")).scalar(), lit(""))
    batches = areas.selectExpr("batch_no", "n_keys AS n_areas", "keys AS area_keys")
    return batches.withColumn("indicator_keys", indicator_keys)


def survey_panel_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the household survey as a wide CSV panel of countries and years, and return its cells."""
    return (
        Loader(LandedTables(spark, input_dir), output_dir)
        .survey_panel()
        .cells()
        .drop("source")
    )


def supply_panel_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the matched supply-side indicators as a wide CSV panel of areas and years, and return its cells."""
    return (
        Loader(LandedTables(spark, input_dir), output_dir)
        .supply_panel()
        .cells()
        .drop("source")
    )


def clean_cross_section(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the study year's cross-section of countries present in all sources, and return its cells."""
    return Loader(LandedTables(spark, input_dir), output_dir).cross_section().cells()
