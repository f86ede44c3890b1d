"""Panels for all sources and years, keyed by country name and bucketed so that they join without a shuffle."""

from dataclasses import asdict, astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    log,
    map_from_entries,
    struct,
)

from panelmill.operators.changes import changes_over_time
from panelmill.operators.correlation import correlation
from panelmill.operators.joins import append_batches, enrich
from panelmill.operators.panel import Indicator, Panel, decode_ordinals
from panelmill.operators.quantiles import MEDIAN, summarize
from panelmill.plans.conform import Sources
from panelmill.plans.loads import STAGE_INPUTS, default_folder
from panelmill.runtime.frames import get_shuffle_partitions
from panelmill.runtime.scratch import pin
from panelmill.runtime.threads import computed_once, run_concurrently
from panelmill.settings import GDP, GDP_PER_CAPITA, SUPPLY, SURVEY, Scope
from panelmill.sources.tables import LandedTables
from panelmill.storage.bucketed import BucketedTable

KEY = "country_name"
MIN_PAIRS = 3

_INPUTS = {
    SURVEY: STAGE_INPUTS[SURVEY],
    SUPPLY: STAGE_INPUTS[SUPPLY],
    GDP: ("wb_observations",),
}


class ConformedPanels:
    """Survey, supply and GDP panels for the countries in the dimension, stored as three identically bucketed tables.

    Decoding, key translation and shuffling run once. After that, any year's cross-section or country's history can be
    assembled without a shuffle. A panel is rebuilt only when its landed input files, the scope or the bucket count
    change. `n_buckets` defaults to the stored bucket count, falling back to the session's shuffle partition count.
    """

    def __init__(
        self,
        tables: LandedTables,
        output_dir: str | None = None,
        scope: Scope = Scope(),
        n_buckets: int | None = None,
    ):
        self.sources = Sources(tables.snapshot(), scope)
        self._spark = tables.spark
        self._n_buckets = n_buckets
        self._folder = f"{output_dir or default_folder(tables)}/conformed"

    @computed_once
    def stored(self) -> dict[str, BucketedTable]:
        """The bucketed table for each source, rebuilt first if stale."""
        tables = {
            source: BucketedTable(self._spark, f"{self._folder}/{source}")
            for source in _INPUTS
        }
        stored_n_buckets = (tables[SURVEY].current() or {}).get("n_buckets")
        n_buckets = (
            self._n_buckets or stored_n_buckets or get_shuffle_partitions(self._spark)
        )
        run_concurrently(
            self._spark,
            *[
                partial(self._update, tables[source], source, n_buckets)
                for source in tables
            ],
        )
        return tables

    def panel(self, source: str, year: int | None = None) -> Panel:
        """Read a source's panel, with one row per ``country_name`` and ``year`` that has a value."""
        table = self.stored[source]
        return Panel(
            table.read(year),
            tuple(Indicator(*fields) for fields in table.required()["indicators"]),
        )

    def covered_years(self) -> list[int]:
        """Return the years in which every source has at least one value."""
        return sorted(
            set.intersection(*(set(table.years()) for table in self.stored.values()))
        )

    def cross_section(self, year: int, prune: bool = True) -> Panel:
        """Return the year's `conform.clean_panel`. Disabling `prune` keeps all-null survey columns and saves a scan."""
        panels = [self.panel(source, year) for source in (SURVEY, SUPPLY, GDP)]
        survey, supply, gdp = (
            panel.with_frame(panel.frame.drop("year")) for panel in panels
        )
        merged = survey.without_empty_indicators() if prune else survey
        for other in (supply, gdp):
            merged = merged.beside(other.with_frame(other.frame.hint("merge")), [KEY])
        return merged

    def changes(self, source: str) -> DataFrame:
        """Return a source's `changes_over_time` with the log GDP ``growth`` over each period, where available."""
        gdp = self.panel(GDP)
        log_gdp_by_year = map_from_entries(
            collect_list(struct("year", log(gdp.value_of(GDP_PER_CAPITA))))
        )
        gdp_history = (
            gdp.frame.groupBy(KEY).agg(log_gdp_by_year.alias("log_gdp")).hint("merge")
        )
        changes = enrich(
            changes_over_time(self.panel(source)), gdp_history, KEY, ["log_gdp"]
        )
        return changes.withColumn(
            "growth", expr("log_gdp[to_year] - log_gdp[from_year]")
        ).drop("log_gdp")

    def _update(self, table: BucketedTable, source: str, n_buckets: int) -> None:
        scope = {
            name: value
            for name, value in asdict(self.sources.scope).items()
            if "year" not in name
        }
        fingerprint = [
            n_buckets,
            scope,
            self.sources.tables.extent(*_INPUTS[source], "wb_countries"),
        ]
        if table.current_for(fingerprint) is None:
            panel = self.sources.conformed_panel(source)
            table.write(
                panel.frame,
                KEY,
                n_buckets,
                fingerprint,
                indicators=list(map(astuple, panel.indicators)),
            )


def yearly_cross_sections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every year's cross-section in long format, for the countries present in all three sources that year."""
    panels = ConformedPanels(LandedTables(spark, input_dir), output_dir)
    yearly_dfs = [
        panels.cross_section(year, prune=False).cells().withColumn("year", lit(year))
        for year in panels.covered_years() or [Scope.year]
    ]
    return append_batches(yearly_dfs).select(
        KEY, "year", "source", "indicator", "value"
    )


def indicator_change_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each indicator's change between a country's consecutive reporting years and compare it to GDP growth.

    Changes are differences for shares and log differences for levels. ``correlation`` relates the change to the
    growth in log GDP per capita across the ``n_with_growth`` countries that have both. It is null for fewer than
    three countries, or if either variable is constant. Missing values are not imputed.
    """
    panels = ConformedPanels(LandedTables(spark, input_dir), output_dir)
    survey_indicators = panels.panel(SURVEY).indicators
    supply_indicators = panels.panel(SUPPLY).indicators
    supply_changes = panels.changes(SUPPLY).withColumn(
        "ordinal", col("ordinal") + len(survey_indicators)
    )
    changes = pin(append_batches([panels.changes(SURVEY), supply_changes]).drop(KEY))
    group_keys = ["ordinal", "from_year", "to_year"]
    with_growth = changes.where("growth IS NOT NULL").groupBy(*group_keys)
    correlations = with_growth.agg(
        count("*").alias("n_with_growth"), correlation("change", "growth")
    )
    report = enrich(
        summarize(changes, group_keys, "change", MEDIAN),
        correlations,
        group_keys,
        ["n_with_growth", "correlation"],
    )
    return decode_ordinals(report, survey_indicators + supply_indicators).selectExpr(
        "source",
        "indicator",
        "from_year",
        "to_year",
        "n_values AS n_countries",
        "mean_value AS mean_change",
        "median_value AS median_change",
        "coalesce(n_with_growth, 0) AS n_with_growth",
        f"if(n_with_growth >= {MIN_PAIRS}, correlation, NULL) AS correlation",
    )
