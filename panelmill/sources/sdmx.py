"""Parse SDMX JSON dataset structures, code lists and data. All three encode a one-element array as a bare object."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode, split, substring

from panelmill.functions.json_text import (
    parse_json_array,
    parse_json_string,
    extract_json_path,
)
from panelmill.functions.numbers import is_year, parse_decimal
from panelmill.operators.columns import with_expensive_column
from panelmill.operators.filters import filter_not_null
from panelmill.operators.joins import append_batches, filter_by_dimension
from panelmill.operators.latest import latest_per_key, sort_key_sql
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import Panel, make_indicators
from panelmill.operators.ranking import number_within_groups
from panelmill.operators.reshape import index_in
from panelmill.runtime.frames import ensure_min_partitions
from panelmill.sources.responses import RecordPath, decode_records

DIMENSION_RECORDS = RecordPath(
    "$.Structure.KeyFamilies.KeyFamily.Components.Dimension", lone_object=True
)
CODE_RECORDS = RecordPath("$.Structure.CodeLists.CodeList.Code", lone_object=True)
SERIES_RECORDS = RecordPath("$.CompactData.DataSet.Series", lone_object=True)

# Record schemas, using the field names of the source API.
DIMENSION_RECORD = "struct<`@conceptRef`: string, `@codelist`: string>"
CODE_RECORD = "struct<`@value`: string, Description: struct<`#text`: string>>"
SERIES_RECORD = (
    "struct<`@FREQ`: string, `@REF_AREA`: string, `@INDICATOR`: string, Obs: string>"
)
OBSERVATION_RECORD = "struct<`@TIME_PERIOD`: string, `@OBS_VALUE`: string>"

ANNUAL = "A"
# The highest-cardinality column comes first, since Spark resolves most sort comparisons on the first column alone.
OBSERVATION_KEY = ("area", "code", "time_period", "freq")
DELIVERY_ORDER = ("payload_id", "series_no", "obs_no")

_MAX_FILTER_CODES = 200

# Codes to filter by: a collection, a predicate, or a DataFrame with a column named like the one being filtered.
CodeSet = Collection[str] | Column | DataFrame


def sdmx_dimensions(responses: DataFrame) -> DataFrame:
    """Return one row per dimension of each structure response, numbered from 0 in key order."""
    dataset_id = parse_json_string(
        extract_json_path("body", "$.Structure.KeyFamilies.KeyFamily['@id']")
    )
    dimensions = decode_records(
        responses, DIMENSION_RECORDS, DIMENSION_RECORD, dataset_id=dataset_id
    )
    return dimensions.selectExpr(
        "payload_id",
        "record_no AS dimension_no",
        "dataset_id",
        "record.`@conceptRef` AS concept",
        "record.`@codelist` AS list_id",
    )


def sdmx_codelist(*response_tables: DataFrame, list_id: str | None = None) -> DataFrame:
    """Return ``list_id``, ``code``, the latest ``description`` and ``first_seen`` per code, for one or all code lists.

    Records are ordered by table, then ``payload_id``, then position in the response body.
    """
    responses = append_batches(
        [
            table.withColumn("table_no", lit(i))
            for i, table in enumerate(response_tables)
        ]
    )
    list_id_col = parse_json_string(
        extract_json_path("body", "$.Structure.CodeLists.CodeList['@id']")
    )
    records = decode_records(
        responses, CODE_RECORDS, CODE_RECORD, list_id=list_id_col
    ).selectExpr(
        "list_id",
        "record.`@value` AS code",
        "record.Description.`#text` AS description",
        "struct(table_no, payload_id, record_no) AS position",
    )
    filtered = filter_not_null(records, "list_id", "code")
    if list_id is not None:
        filtered = filtered.where(col("list_id") == list_id)
    codes = filtered.groupBy("code", "list_id").agg(
        expr("max_by(description, position) AS description"),
        expr("min(position) AS first_seen"),
    )
    return codes.select("list_id", "code", "description", "first_seen")


def add_code_ordinals(codelist: DataFrame) -> DataFrame:
    """Replace ``first_seen`` with ``ordinal``, which numbers each list's codes from 1 in first-seen order."""
    return number_within_groups(codelist, ["list_id"], ["first_seen"], "ordinal").drop(
        "first_seen"
    )


def requested_dataset() -> Column:
    """Extract the dataset ID, which is the second path segment of a data request like ``CompactData/FAS/...``."""
    return get(split("request", "/"), 1)


def sdmx_observations(
    responses: DataFrame, keep_singletons: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per observation that has a value, with its position in the response and in its series.

    ``value`` is null if the text isn't a plain decimal number. Duplicates are kept. If `keep_singletons` is false,
    a series whose only observation is a bare object is skipped. `keep` lists the columns to pass through.
    """
    bodies = ensure_min_partitions(
        responses.select("payload_id", "body", *keep), "payload_id"
    )
    series = decode_records(bodies, SERIES_RECORDS, SERIES_RECORD).selectExpr(
        "payload_id",
        "record_no AS series_no",
        "record.`@FREQ` AS freq",
        "record.`@REF_AREA` AS area",
        "record.`@INDICATOR` AS code",
        "record.Obs AS listed",
        *keep,
    )
    observations = series.select(
        "*",
        posexplode(
            parse_json_array("listed", OBSERVATION_RECORD, keep_singletons)
        ).alias("obs_no", "obs"),
    )
    flattened = observations.selectExpr(
        *keep,
        *DELIVERY_ORDER,
        "freq",
        "area",
        "code",
        "obs.`@TIME_PERIOD` AS time_period",
        "obs.`@OBS_VALUE` AS text",
    )
    return with_expensive_column(
        flattened.where("text IS NOT NULL"), "value", parse_decimal("text")
    ).drop("text")


def filter_sdmx_observations(
    observations: DataFrame,
    freq: str = ANNUAL,
    areas: CodeSet | None = None,
    codes: CodeSet | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the numeric observations that match the given frequency, areas, codes and inclusive year range.

    Adds ``year``. An annual period must be exactly a year; other periods, such as ``2017-Q1``, must start with one.
    """
    year = col("time_period") if freq == ANNUAL else substring("time_period", 1, 4)
    df = observations.where((col("freq") == freq) & is_year(year)).withColumn(
        "year", year.try_cast("int")
    )
    if years is not None:
        df = df.where(col("year").between(*years))
    df = df.where("value IS NOT NULL")
    for col_name, code_set in (("code", codes), ("area", areas)):
        if isinstance(code_set, DataFrame):
            df = filter_by_dimension(df, code_set, col_name, skewed=True)
        elif code_set is not None:
            df = df.where(
                code_set
                if isinstance(code_set, Column)
                else col(col_name).isin(list(code_set))
            )
    return df


def sdmx_cells(
    observations: DataFrame,
    codes: Lookup,
    areas: DataFrame,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Sum annual values by ``area``, ``year`` and ``indicator`` (the code's description) for the given codes and areas.

    `codes` and `areas` are rows of `sdmx_codelist`. Codes that share a description are summed together, as are
    duplicate observations.
    """
    values = _annual_values(
        observations, codes, expr("description AS indicator"), years
    )
    return _filter_to_listed_areas(
        values.groupBy("area", "year", "indicator").agg(expr("sum(value) AS value")),
        areas,
    )


def sdmx_panel(
    observations: DataFrame,
    codes: Lookup,
    areas: DataFrame,
    source: str,
    years: tuple[int, int] | None = None,
) -> Panel:
    """Return `sdmx_cells` pivoted to one row per area and year, with one column per description in sorted order."""
    names = sorted(
        row.description
        for row in codes.frame.select("description").distinct().collect()
    )
    values = _annual_values(
        observations, codes, index_in(names, "description").alias("ordinal"), years
    )
    panel = Panel.from_sums(values, make_indicators(source, names))
    return panel.with_frame(_filter_to_listed_areas(panel.frame, areas))


def _annual_values(
    observations: DataFrame, codes: Lookup, label: Column, years: tuple[int, int] | None
) -> DataFrame:
    # Also apply a small code list as a filter, which prunes series before their observations are decoded.
    code_list = (
        [row.code for row in codes.frame.collect()]
        if codes.measures["n_rows"] <= _MAX_FILTER_CODES
        else None
    )
    df = filter_sdmx_observations(observations, codes=code_list, years=years).select(
        "area", "year", "code", "value"
    )
    return codes.select("code", label).join(df, ["code"]).drop("code")


def _filter_to_listed_areas(sums: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep only the given areas. Applied after aggregation, when even a heavily duplicated area has few rows."""
    return filter_by_dimension(
        sums, areas.selectExpr("code AS area"), "area", listed_once=True
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each key, ignoring rows with a null key column or value."""
    return latest_per_key(
        filter_not_null(observations, *OBSERVATION_KEY, "value"),
        OBSERVATION_KEY,
        DELIVERY_ORDER,
    )


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """Return each duplicated observation with its delivery count, distinct value count, sum and latest value."""
    per_value = (
        filter_not_null(observations, *OBSERVATION_KEY, "value")
        .groupBy(*OBSERVATION_KEY, "value")
        .agg(
            expr("count(*) AS n"),
            expr(f"max({sort_key_sql(DELIVERY_ORDER)}) AS last_delivery"),
        )
    )
    per_observation = per_value.groupBy("freq", "area", "code", "time_period").agg(
        expr("sum(n) AS n_deliveries"),
        expr("count(*) AS n_distinct"),
        expr("sum(n * value) AS summed_value"),
        expr("max_by(value, last_delivery) AS latest_value"),
    )
    return per_observation.where("n_deliveries > 1")
