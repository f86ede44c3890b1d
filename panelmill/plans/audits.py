"""Data quality checks for invalid, missing or duplicate landed data, and for countries dropped from the study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, explode, expr, lit, try_divide

from panelmill.functions.expressions import typed_literal
from panelmill.operators.filters import filter_not_null
from panelmill.operators.joins import (
    align_columns,
    append_batches,
    audit_translation,
    enrich,
)
from panelmill.operators.lookup import Lookup
from panelmill.plans.conform import Sources
from panelmill.runtime.scratch import new_folder, pin, checkpoint_and_measure
from panelmill.runtime.threads import run_concurrently
from panelmill.settings import Scope
from panelmill.sources import paged, sdmx
from panelmill.sources.responses import classify_responses
from panelmill.sources.tables import LandedTables
from panelmill.storage.tables import StoredTable

# Location of the records within the response body, by landed table.
RESPONSE_TABLES = {
    "wb_sources": paged.PAGE_RECORDS,
    "wb_indicators": paged.PAGE_RECORDS,
    "wb_countries": paged.PAGE_RECORDS,
    "sdmx_structure": sdmx.DIMENSION_RECORDS,
    "sdmx_codes": sdmx.CODE_RECORDS,
    "sdmx_areas": sdmx.CODE_RECORDS,
    "sdmx_data": sdmx.SERIES_RECORDS,
}


def response_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the status of each landed response and write non-``ok`` responses to ``quarantine`` for refetching."""
    tables = LandedTables(spark, input_dir)
    classified_dfs = [
        classify_responses(tables.read(name), location).withColumn(
            "table_name", lit(name)
        )
        for name, location in RESPONSE_TABLES.items()
    ]
    # Materialize so that each body is parsed once. Null out valid bodies first to avoid copying most of the data.
    status_df = pin(
        append_batches(classified_dfs).withColumn(
            "body", expr("if(status = 'ok', NULL, body)")
        )
    )
    invalid_df = status_df.where("status != 'ok'").select(
        "table_name", "payload_id", "fetched_at", "request", "body", "status"
    )
    StoredTable(
        spark, f"{output_dir or new_folder(spark, 'validation')}/quarantine"
    ).write(invalid_df)
    return status_df.select("table_name", "payload_id", "status", "n_records")


def missing_country_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each country listing has all its expected pages, and which pages to refetch."""
    return paged.missing_pages(LandedTables(spark, input_dir).read("wb_countries"))


def missing_country_page_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return missing country pages as ranges (``request``, ``first_page``, ``last_page``), with no page limit."""
    return paged.missing_page_ranges(
        LandedTables(spark, input_dir).read("wb_countries")
    )


def supply_repeat_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate supply-side observations, which inflate the summed panel."""
    return sdmx.duplicate_observations(
        sdmx.sdmx_observations(LandedTables(spark, input_dir).read("sdmx_data"))
    )


def source_alignment(
    spark: SparkSession, input_dir: str, year: int = Scope.year
) -> DataFrame:
    """Compare source coverage for each country name spelling and flag whether it is included in the study."""
    sources = Sources(LandedTables(spark, input_dir))
    survey, supply, countries = run_concurrently(
        spark,
        lambda: sources.survey_cells(year),
        lambda: sources.supply_cells((year, year)),
        lambda: sources.countries,
    )
    survey_counts = survey.groupBy("country_name").agg(
        expr("int(count(*)) AS n_survey_cells")
    )
    supply_counts = supply.groupBy(expr("area AS iso2code")).agg(
        expr("int(count(*)) AS n_supply_cells")
    )
    dimension_df = countries.frame.selectExpr(
        "country_name", "iso2code", "true AS in_dimension"
    )
    dimension_df = enrich(
        dimension_df, supply_counts, "iso2code", ["n_supply_cells"], skewed=True
    )
    aligned_df = align_columns(
        [dimension_df, survey_counts, sources.gdp(year)], "country_name"
    )
    return aligned_df.fillna(
        {"in_dimension": False, "n_survey_cells": 0, "n_supply_cells": 0}
    ).selectExpr(
        "country_name",
        "in_dimension",
        "n_survey_cells",
        "n_supply_cells",
        "gdp_per_capita",
        "in_dimension AND n_survey_cells > 0 AND n_supply_cells > 0 AND gdp_per_capita IS NOT NULL AS in_study",
    )


def _flag_countries(df: DataFrame, countries: Lookup) -> DataFrame:
    """Add ``is_country``: true if the name is in the country dimension, otherwise null."""
    return enrich(
        df,
        countries.hinted.withColumn("is_country", lit(True)),
        "country_name",
        ["is_country"],
    )


def country_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find spellings in the feed that match the country dimension by code only. Joins on name drop these records.

    ``listed_name`` is the dimension's name for the code. If there are several (see ``n_listed_names``), the first
    in code point order is used.
    """
    sources = Sources(LandedTables(spark, input_dir))
    records = sources.tables.read("wb_observations").selectExpr(
        "country.value AS country_name", "country.id AS iso2code"
    )
    name_counts = (
        filter_not_null(records, *records.columns)
        .groupBy(*records.columns)
        .agg(expr("count(*) AS n_rows"))
    )
    dimension_df = sources.countries.frame.groupBy("iso2code").agg(
        expr("min(country_name) AS listed_name"), expr("count(*) AS n_listed_names")
    )
    unmatched_df = _flag_countries(name_counts, sources.countries).where(
        "is_country IS NULL"
    )
    variants = Lookup(dimension_df).join(unmatched_df, ["iso2code"])
    return variants.selectExpr(
        "country_name AS spelling",
        "iso2code",
        "listed_name",
        "n_listed_names",
        "n_rows",
    )


def supply_translation_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether mapping each area code to a country name drops, keeps or fans out its annual observations."""
    sources = Sources(LandedTables(spark, input_dir))
    annual_df = sdmx.filter_sdmx_observations(
        sdmx.sdmx_observations(sources.tables.read("sdmx_data"))
    )
    return audit_translation(
        annual_df, sources.countries, "area", "country_name", listed_as="iso2code"
    )


def indicator_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count and fraction of countries in the dimension that report each survey indicator per wave."""
    sources = Sources(LandedTables(spark, input_dir))
    cells, countries = run_concurrently(
        spark, sources.survey_cells, lambda: sources.countries
    )
    flagged_df = _flag_countries(cells, countries)
    # Years have four digits, so the set of waves collected to the driver is bounded.
    country_counts, metrics = checkpoint_and_measure(
        flagged_df.groupBy("indicator", "year").agg(
            count("is_country").alias("n_countries")
        ),
        waves=collect_set("year"),
    )
    expected_df = sources.indicator_names.frame.select("indicator").distinct()
    expected_df = expected_df.withColumn(
        "year", explode(typed_literal(sorted(metrics["waves"]), "array<int>"))
    )
    coverage_df = enrich(
        expected_df, country_counts, ["indicator", "year"], ["n_countries"]
    ).fillna({"n_countries": 0})
    return coverage_df.withColumn(
        "coverage", try_divide("n_countries", lit(countries.measures["n_rows"]))
    )
