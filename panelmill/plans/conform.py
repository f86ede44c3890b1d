"""Decode the study's sources and conform them to common join keys. This module writes no tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, lit, size

from panelmill.operators.filters import filter_not_null, filter_period
from panelmill.operators.joins import append_batches, filter_by_dimension, translate_key
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import Panel
from panelmill.operators.partitions import repartition_by_keys
from panelmill.operators.phrases import search_phrases
from panelmill.operators.ranking import number_rows
from panelmill.runtime.threads import computed_once, run_concurrently
from panelmill.settings import GDP_PER_CAPITA, SUPPLY, SURVEY, Scope
from panelmill.sources import observations, paged, sdmx
from panelmill.sources.tables import LandedTables

# Approximate number of panel cells that use as much memory as one long-format row.
_CELLS_PER_LONG_ROW = 8


class Sources:
    """Dimensions, catalogs and panels built from one set of landed tables. Tables are read lazily.

    `records` overrides the landed observation records, for example with a copy whose names have been corrected.
    """

    def __init__(
        self,
        tables: LandedTables,
        scope: Scope = Scope(),
        records: DataFrame | None = None,
    ):
        self.tables = tables
        self.scope = scope
        self._records = records

    def records(self) -> DataFrame:
        return (
            self.tables.read("wb_observations")
            if self._records is None
            else self._records
        )

    @computed_once
    def countries(self) -> Lookup:
        """The country dimension, decoded once and reused across joins."""
        return Lookup(
            paged.wb_countries(self.tables.read("wb_countries")).drop("capital")
        )

    def catalog(self) -> DataFrame:
        """Return the household survey's indicators, or no rows if no dataset matches the survey name."""
        dataset = paged.wb_source_lookup(
            self.tables.read("wb_sources"), [self.scope.survey_name], missing=None
        )
        return paged.wb_indicator_catalog(
            self.tables.read("wb_indicators"), dataset.first().source_id
        )

    @computed_once
    def indicator_names(self) -> Lookup:
        """A lookup of ``indicator_id``, ``indicator`` and ``first_seen`` position from `catalog`."""
        return Lookup(self.catalog().drop("source_id"))

    def survey_cells(self, year: int | None = None) -> DataFrame:
        """Return the latest survey cells for one or all years in long format, including country aggregates."""
        return observations.wb_indicator_cells(
            self.records(), self.indicator_names, year
        )

    def survey_panel(self, year: int | None = None) -> Panel:
        """Return `survey_cells` as a panel with one row per country and year."""
        return observations.wb_indicator_panel(
            self.records(), self.indicator_names, SURVEY, year
        )

    def gdp(self, year: int | None = None) -> DataFrame:
        """Return ``country_name``, ``year`` and ``gdp_per_capita``. Withdrawn values are null."""
        snapshot = observations.wb_indicator_snapshot(
            self.records(), self.scope.gdp_indicator_id, year
        )
        return snapshot.withColumnRenamed("value", "gdp_per_capita")

    def supply_codes(self) -> DataFrame:
        """Return the code list of all supply-side indicators."""
        return sdmx.sdmx_codelist(
            self.tables.read("sdmx_codes"), list_id=self.scope.indicator_list
        )

    def supply_areas(self) -> DataFrame:
        """Return the code list of reporting areas."""
        return sdmx.sdmx_codelist(
            self.tables.read("sdmx_areas"), list_id=self.scope.area_list
        )

    def supply_indicators(self) -> DataFrame:
        """Return the codes matching the scope's search phrases, with their ``ordinal`` in the full code list."""
        numbered_codes, _ = number_rows(self.supply_codes(), ["first_seen"], "ordinal")
        return self._searched(numbered_codes).select("code", "description", "ordinal")

    @computed_once
    def found_codes(self) -> Lookup:
        """A lookup of ``code`` and ``description`` for `supply_indicators`."""
        return Lookup(self._searched(self.supply_codes()).select("code", "description"))

    def supply_cells(
        self, years: tuple[int, int] | None = None, responses: DataFrame | None = None
    ) -> DataFrame:
        """Return long-format `supply_indicators` values per listed area and year from `responses` (default: all)."""
        return sdmx.sdmx_cells(
            self._delivered(responses), self.found_codes, self.supply_areas(), years
        )

    def supply_panel(self, years: tuple[int, int] | None = None) -> Panel:
        """Return `supply_cells` as a panel with one row per area and year."""
        return sdmx.sdmx_panel(
            self._delivered(), self.found_codes, self.supply_areas(), SUPPLY, years
        )

    def conformed_panel(self, source: str) -> Panel:
        """Return one row per country in the dimension and ``year`` for which the source has a value."""
        if source == SUPPLY:
            supply = self.supply_panel()
            return supply.with_frame(
                translate_area_to_country_name(supply.pinned().frame, self.countries)
            )
        panel = (
            self.survey_panel().with_values()
            if source == SURVEY
            else _label_panel(self.gdp())
        )
        matched_df = filter_by_dimension(
            panel.frame, self.countries.hinted, "country_name", listed_once=True
        )
        return panel.with_frame(matched_df)

    def cross_section(self) -> Panel:
        """Build `clean_panel` for the scope's year directly from the landed tables."""
        year = self.scope.year
        survey, supply, countries = run_concurrently(
            self.tables.spark,
            lambda: self.survey_panel(year).pinned(),
            lambda: self.supply_panel((year, year)),
            lambda: self.countries,
        )
        return clean_panel(survey, supply, countries, self.gdp(year), year)

    def facts(self) -> DataFrame:
        """Return long-format cells from all sources and years for the countries in the dimension."""
        survey, supply, countries = run_concurrently(
            self.tables.spark,
            self.survey_cells,
            self.supply_cells,
            lambda: self.countries,
        )
        wb_cells = append_batches(
            [survey.withColumn("source", lit(SURVEY)), _label_panel(self.gdp()).cells()]
        )
        wb_facts = filter_by_dimension(
            wb_cells, countries.hinted, "country_name", listed_once=True
        )
        supply_facts = translate_area_to_country_name(supply, countries).withColumn(
            "source", lit(SUPPLY)
        )
        return append_batches([wb_facts, supply_facts]).select(
            "country_name", "year", "source", "indicator", "value"
        )

    def covered_facts(self) -> DataFrame:
        """Return `facts` for the country-year pairs present in all three sources."""
        n_sources = size(
            collect_set("source").over(Window.partitionBy("country_name", "year"))
        )
        return (
            self.facts()
            .withColumn("n_sources", n_sources)
            .where("n_sources = 3")
            .drop("n_sources")
        )

    def _delivered(self, responses: DataFrame | None = None) -> DataFrame:
        responses = self.tables.read("sdmx_data") if responses is None else responses
        if self.scope.supply_dataset is not None:
            responses = responses.where(
                sdmx.requested_dataset() == self.scope.supply_dataset
            )
        return sdmx.sdmx_observations(responses, self.scope.keep_singletons)

    def _searched(self, codes: DataFrame) -> DataFrame:
        return search_phrases(codes, "description", self.scope.supply_phrases)


def covered_countries(
    survey: Panel,
    supply: Panel,
    countries: Lookup,
    year: int,
    subset: Lookup | None = None,
) -> Panel:
    """Return one row per country in the dimension that has a value in both panels for `year`.

    Survey columns that are null that year for every country in the dimension are dropped. All supply columns are kept.
    `subset` restricts the result to the given ``country_name`` values without changing the schema.
    `survey` is read twice, so pin it unless it comes from a stored table.
    """

    def filter_known_countries(df: DataFrame) -> DataFrame:
        return filter_by_dimension(
            df, countries.hinted, "country_name", listed_once=True
        )

    pruned_survey = survey.with_frame(
        _filter_year(survey, year)
    ).without_empty_indicators(among=filter_known_countries)
    matched_survey = pruned_survey.with_frame(
        filter_known_countries(repartition_by_country(pruned_survey, countries))
    )
    if subset is not None:
        matched_survey = matched_survey.with_frame(
            matched_survey.frame.join(subset.hinted, "country_name", "left_semi")
        )
        countries = Lookup(
            countries.frame.join(subset.hinted, "country_name", "left_semi")
        )
    return matched_survey.beside(
        supply.with_frame(
            translate_area_to_country_name(_filter_year(supply, year), countries)
        ),
        ["country_name"],
    )


def clean_panel(
    survey: Panel,
    supply: Panel,
    countries: Lookup,
    gdp: DataFrame,
    year: int,
    subset: Lookup | None = None,
) -> Panel:
    """Return one year's cross-section: the `covered_countries` that have a GDP value, with GDP as the last column."""
    gdp_panel = _label_panel(filter_period(gdp, "year", year).drop("year"))
    return covered_countries(survey, supply, countries, year, subset).beside(
        gdp_panel, ["country_name"]
    )


def repartition_by_country(panel: Panel, countries: Lookup) -> DataFrame:
    """Prepare a panel with one row per country for repeated joins on ``country_name``.

    If the dimension is too large to broadcast, shuffle the rows once, deriving the partition count from the cell count.
    """
    n_long_rows = countries.measures["n_rows"] * (
        1 + len(panel.indicators) // _CELLS_PER_LONG_ROW
    )
    return (
        panel.frame
        if countries.is_small
        else repartition_by_keys(panel.frame, ["country_name"], n_long_rows)
    )


def translate_area_to_country_name(df: DataFrame, countries: Lookup) -> DataFrame:
    """Replace the ``area`` code with ``country_name``. A code shared by several names yields one row per name."""
    return translate_key(df, countries, "area", "country_name", listed_as="iso2code")


def _filter_year(panel: Panel, year: int) -> DataFrame:
    return filter_period(panel.with_values().frame, "year", year).drop("year")


def _label_panel(gdp: DataFrame) -> Panel:
    return Panel.from_columns(filter_not_null(gdp, "gdp_per_capita"), [GDP_PER_CAPITA])
