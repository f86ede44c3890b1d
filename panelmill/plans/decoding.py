"""Decode landed responses and cached files into flat, typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelmill.operators import joins
from panelmill.operators.columns import flatten_struct, rename_columns
from panelmill.operators.filters import filter_not_null
from panelmill.operators.latest import latest_per_key
from panelmill.operators.phrases import count_phrases
from panelmill.operators.reshape import pivot_sum
from panelmill.plans.conform import Sources, translate_area_to_country_name
from panelmill.plans.slices import DecodedObservations
from panelmill.runtime.frames import ensure_min_partitions
from panelmill.runtime.scratch import new_folder
from panelmill.settings import SUPPLY, SURVEY, Scope
from panelmill.sources import csv_exports, paged, sdmx
from panelmill.sources.tables import LandedTables
from panelmill.storage.csv_files import read_csv, write_csv

# Default slice: count indicators for lower-income countries in the years before the study year.
SLICE_INCOME_GROUPS = ("Lowest income band", "Lower income band")
SLICE_CODE_SUFFIX = "_CNT"
SLICE_YEARS = (2014, 2016)

# Header of the value column in exported observation records.
EXPORT_VALUE_TITLE = 'Value, "as reported" (% or level)'


def country_page_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all records from the landed country pages, with lineage to the source response."""
    return paged.wb_country_records(LandedTables(spark, input_dir).read("wb_countries"))


def sdmx_dimensions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dimensions of each SDMX dataset, in key order, with their code lists."""
    return sdmx.sdmx_dimensions(LandedTables(spark, input_dir).read("sdmx_structure"))


def sdmx_code_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all SDMX codes with their latest descriptions, numbered within each code list."""
    tables = LandedTables(spark, input_dir)
    return sdmx.add_code_ordinals(
        sdmx.sdmx_codelist(tables.read("sdmx_codes"), tables.read("sdmx_areas"))
    )


def sdmx_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all observations from the landed SDMX data responses, including duplicates."""
    return sdmx.sdmx_observations(LandedTables(spark, input_dir).read("sdmx_data"))


def sdmx_labelled_slice(
    spark: SparkSession,
    input_dir: str,
    income_groups: tuple[str, ...] = SLICE_INCOME_GROUPS,
    code_suffix: str = SLICE_CODE_SUFFIX,
    years: tuple[int, int] = SLICE_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return annual observations filtered by income group, code suffix and year, with country names and descriptions.

    Rows are read from the stored `DecodedObservations`, so only the first slice parses the responses.
    """
    sources = Sources(LandedTables(spark, input_dir))
    countries = paged.wb_countries(sources.tables.read("wb_countries")).where(
        col("income_group").isin(*income_groups)
    )
    slice_df = DecodedObservations(sources.tables, output_dir).slice(
        codes=col("code").endswith(code_suffix), years=years
    )
    joined_df = joins.translate_key(
        slice_df.drop("freq", "time_period"),
        countries,
        "area",
        "country_name",
        "iso2code",
    )
    labelled_df = joins.label_codes(joined_df, sources.supply_codes())
    return labelled_df.select(
        *sdmx.DELIVERY_ORDER, "country_name", "year", "code", "description", "value"
    )


def pivot_years_sum(
    spark: SparkSession, input_dir: str, years: tuple[int, int] = (2014, 2018)
) -> DataFrame:
    """Pivot annual observations to one row per area and code and one column per year, summing duplicates."""
    annual_df = sdmx.filter_sdmx_observations(sdmx_observations(spark, input_dir))
    year_columns = {year: f"y{year}" for year in range(years[0], years[1] + 1)}
    return pivot_sum(annual_df, ["area", "code"], "year", "value", year_columns)


def csv_panel_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the cached wide CSV panels into one long table, parsing each file with its own header."""
    return csv_exports.panel_cells(LandedTables(spark, input_dir).read("csv_exports"))


def csv_history_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the cached CSV panels to the fact table schema to backfill earlier years.

    The file name prefix identifies the source. Survey files use country names and supply files use country codes.
    For each cell, the last non-empty field is kept, ordered by file, line and column. A later ``n/a`` therefore
    removes an earlier value, while an empty field is ignored.
    """
    sources = Sources(LandedTables(spark, input_dir))
    files = sources.tables.read("csv_exports")

    def get_latest_cells(source: str, key: str) -> DataFrame:
        cells = csv_exports.panel_cells(
            files.where(col("file_name").startswith(f"{source}_"))
        )
        cells = filter_not_null(cells, "entity", "year").withColumnRenamed(
            "entity", key
        )
        return latest_per_key(
            cells, [key, "year", "indicator"], csv_exports.FIELD_ORDER
        ).withColumn("source", lit(source))

    countries = sources.countries
    survey = joins.filter_by_dimension(
        get_latest_cells(SURVEY, "country_name"), countries.hinted, "country_name"
    )
    supply = translate_area_to_country_name(get_latest_cells(SUPPLY, "area"), countries)
    facts = filter_not_null(joins.append_batches([survey, supply]), "value")
    return facts.select("country_name", "year", "source", "indicator", "value")


def csv_type_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the type of each column in the cached CSV files from all of its values."""
    return csv_exports.infer_column_types(
        LandedTables(spark, input_dir).read("csv_exports")
    )


def csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all observation records to a new directory of CSV files, then read them back."""
    export_dir = output_dir or new_folder(spark, "records")
    records = flatten_struct(
        LandedTables(spark, input_dir).read("wb_observations").drop("fetched_at"),
        "country",
    )
    export_df = rename_columns(
        records,
        {
            "id": "country_code",
            "value": "country_name",
            "obs_value": EXPORT_VALUE_TITLE,
        },
    )
    write_csv(export_df, export_dir)
    return rename_columns(
        read_csv(spark, export_dir, export_df.schema, line_end="\n"),
        {EXPORT_VALUE_TITLE: "obs_value"},
    )


def csv_bundle_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the small cached files into a few CSV files, one record per input file, then read back their cells.

    Each file body becomes one quoted field with embedded line breaks and quotes. The bundle remains splittable.
    """
    bundle_dir = output_dir or new_folder(spark, "bundle")
    files = LandedTables(spark, input_dir).read("csv_exports")
    write_csv(files, bundle_dir)
    return csv_exports.panel_cells(
        read_csv(spark, bundle_dir, files.schema, line_end="\n")
    )


def csv_indicator_mentions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count case-insensitive occurrences of each survey and supply indicator name in each cached file.

    Use this to find the files to review when an indicator is revised. Nothing is parsed, so malformed files count too.
    """
    sources = Sources(LandedTables(spark, input_dir))
    indicator_names = (
        sources.catalog()
        .select("indicator")
        .union(sources.supply_codes().select("description"))
    )
    phrases = [row.indicator for row in indicator_names.dropna().distinct().collect()]
    files = ensure_min_partitions(sources.tables.read("csv_exports"), "file_id")
    return count_phrases(files, "body", phrases).selectExpr(
        "file_id", "phrase AS indicator", "n_occurrences"
    )


def attach_geometry(
    spark: SparkSession, input_dir: str, year: int = Scope.year
) -> DataFrame:
    """Return every map shape with its geometry and, where available, its country name, income group and GDP."""
    sources = Sources(LandedTables(spark, input_dir))
    countries = paged.wb_countries(sources.tables.read("wb_countries"))
    countries = countries.selectExpr(
        "country_id AS iso_a3", "country_name", "income_group"
    )
    countries_with_gdp = joins.enrich(
        countries, sources.gdp(year), "country_name", ["gdp_per_capita"]
    )
    shapes = sources.tables.read("country_shapes").drop("shape_name")
    return joins.attach_geometry(
        shapes, countries_with_gdp, "iso_a3", shape_id="shape_id"
    ).select(
        "shape_id",
        "iso_a3",
        "continent",
        "geometry_wkb",
        "country_name",
        "income_group",
        "gdp_per_capita",
    )
