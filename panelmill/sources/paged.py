"""Parsers for the paginated JSON API behind the ``wb_*`` tables. Responses have the form ``[meta, records]``.

Records are ordered by ``payload_id``, then by position in the body; later records are newer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from panelmill.functions.json_text import parse_json_int, extract_json_path
from panelmill.functions.text import is_in_ignore_case
from panelmill.operators.columns import (
    flatten_struct,
    project_columns,
    rename_columns,
    with_expensive_column,
)
from panelmill.operators.filters import filter_non_empty, filter_not_null
from panelmill.operators.latest import latest_per_key, sort_key_sql
from panelmill.operators.lookup import Lookup
from panelmill.operators.ranking import concat_in_order, number_rows
from panelmill.runtime.scratch import pin
from panelmill.sources.responses import RecordPath, count_records, decode_records

PAGE_RECORDS = RecordPath("$[1]", lone_object=False)
RECORD_ORDER = ("payload_id", "record_no")

# Record schemas, using the API's field names.
SOURCE_RECORD = "struct<id: string, name: string>"
INDICATOR_RECORD = "struct<id: string, name: string, source: struct<id: string>>"
COUNTRY_RECORD = """struct<
    id: string, iso2Code: string, name: string, capitalCity: string,
    incomeLevel: struct<id: string, iso2code: string, value: string>>"""

_COUNTRY_COLUMNS = {
    "id": "country_id",
    "iso2Code": "iso2code",
    "name": "country_name",
    "capitalCity": "capital",
    "income_value": "income_group",
}
_PAGES_PER_BLOCK = 4096


def _meta_number(field_name: str) -> Column:
    return parse_json_int(extract_json_path("body", f"$[0].{field_name}"))


def wb_records(
    responses: DataFrame, record_type: str, with_page: bool = True
) -> DataFrame:
    """Return one row per record of each parseable page: ``payload_id``, ``record_no``, ``page_no`` and its fields.

    Pass ``with_page=False`` to omit ``page_no`` and avoid an extra parse of each body.
    """
    page_cols = {"page_no": _meta_number("page")} if with_page else {}
    return decode_records(responses, PAGE_RECORDS, record_type, **page_cols).select(
        *RECORD_ORDER, *page_cols, "record.*"
    )


def wb_source_lookup(
    responses: DataFrame, names: Sequence[str], missing: str | None = ""
) -> DataFrame:
    """Map each ``name`` to the ``source_id`` of the latest dataset whose lower-cased name matches it."""
    sources = wb_records(responses, SOURCE_RECORD, with_page=False)
    sort_key = expr(sort_key_sql(RECORD_ORDER))
    matches = [
        struct(
            lit(name).alias("name"),
            coalesce(
                max_by("id", when(is_in_ignore_case("name", name), sort_key)),
                lit(missing),
            ).alias("source_id"),
        )
        for name in names
    ]
    return sources.agg(array(*matches).alias("matches")).select(inline("matches"))


def wb_indicator_catalog(responses: DataFrame, source_id: str | None) -> DataFrame:
    """Return a dataset's indicators: ``indicator_id``, ``source_id``, latest name and ``first_seen`` position."""
    records = wb_records(responses, INDICATOR_RECORD, with_page=False).where(
        col("source.id") == lit(source_id)
    )
    sort_key = sort_key_sql(RECORD_ORDER)
    return (
        filter_not_null(records, "id", "name")
        .groupBy(expr("id AS indicator_id"), expr("source.id AS source_id"))
        .agg(
            expr(f"max_by(name, {sort_key}) AS indicator"),
            expr(f"min({sort_key}) AS first_seen"),
        )
    )


def wb_country_records(responses: DataFrame, with_page: bool = True) -> DataFrame:
    """Return all country records with flattened columns, without filtering or deduplication."""
    records = flatten_struct(
        wb_records(responses, COUNTRY_RECORD, with_page),
        "incomeLevel",
        prefix="income_",
    )
    return rename_columns(records, _COUNTRY_COLUMNS)


def wb_countries(responses: DataFrame) -> DataFrame:
    """Return the latest record per country name. Country aggregates, identified by having no capital, are excluded."""
    records = filter_not_null(
        wb_country_records(responses, with_page=False), "country_name"
    )
    latest = latest_per_key(
        filter_non_empty(records, "capital"), ["country_name"], RECORD_ORDER
    )
    return project_columns(
        latest, ["country_name", "country_id", "iso2code", "capital", "income_group"]
    )


def _page_numbers(responses: DataFrame) -> DataFrame:
    """Return each response's ``request``, ``page`` and ``pages``.

    The last two are null unless the response has records and both values are integers.
    """
    parsed = count_records(responses, PAGE_RECORDS)
    for name in ("page", "pages"):
        parsed = with_expensive_column(parsed, name, _meta_number(name))
    is_valid = "n_records > 0 AND page IS NOT NULL AND pages IS NOT NULL"
    return parsed.selectExpr(
        "request",
        f"if({is_valid}, page, NULL) AS page",
        f"if({is_valid}, pages, NULL) AS pages",
    )


def missing_page_ranges(responses: DataFrame) -> DataFrame:
    """Return the expected pages that have no valid response, as one row per ``request`` and contiguous page range.

    The cost scales with the number of pages received, regardless of the reported page count.
    """
    received = pin(
        _page_numbers(responses)
        .dropna()
        .groupBy("request", "page")
        .agg(expr("max(pages) AS pages"))
    )
    page_counts = Lookup(
        received.groupBy("request")
        .agg(expr("max(pages) AS announced"))
        .where("announced > 0")
    )
    in_range = page_counts.join(received, ["request"], row_key="page").where(
        "page BETWEEN 1 AND announced"
    )
    sentinels = page_counts.frame.selectExpr(
        "request", "explode(array(0L, announced + 1L)) AS page"
    )
    boundaries, _ = number_rows(
        sentinels.union(in_range.select("request", "page")), ["request", "page"]
    )
    next_pages = boundaries.selectExpr(
        "request", "row_no - 1 AS row_no", "page AS next_page"
    )
    gaps = boundaries.join(next_pages, ["request", "row_no"]).where(
        "next_page > page + 1"
    )
    return gaps.selectExpr(
        "request", "int(page + 1) AS first_page", "int(next_page - 1) AS last_page"
    )


def missing_pages(responses: DataFrame) -> DataFrame:
    """Report page completeness per request: how many pages were received and which must be refetched.

    Pages are checked in blocks, but a request's missing page numbers are concatenated into a single string. Use
    `missing_page_ranges` for requests that may be missing millions of pages.
    """
    page_numbers = _page_numbers(responses)
    blocks = pin(
        page_numbers.groupBy(
            "request", expr(f"(bigint(page) - 1) div {_PAGES_PER_BLOCK} AS block")
        ).agg(
            expr("count(*) AS n_responses"),
            expr("count(page) AS n_good"),
            expr("max(pages) AS pages_announced"),
            expr("collect_set(page) AS landed"),
        )
    )
    request_stats = blocks.groupBy("request").agg(
        expr("sum(n_responses) AS n_responses"),
        expr("sum(n_good) AS n_good"),
        expr("max(pages_announced) AS pages_announced"),
        expr("int(sum(size(landed))) AS pages_landed"),
    )
    block_ids_sql = f"if(pages_announced > 0, sequence(0L, (pages_announced - 1) div {_PAGES_PER_BLOCK}), NULL)"
    expected_sql = f"sequence(block * {_PAGES_PER_BLOCK} + 1, least((block + 1) * {_PAGES_PER_BLOCK}, pages_announced))"
    gaps_sql = f"nullif(array_join(array_except({expected_sql}, coalesce(landed, array())), ','), '')"
    return (
        request_stats.selectExpr("*", f"explode_outer({block_ids_sql}) AS block")
        .join(blocks.select("request", "block", "landed"), ["request", "block"], "left")
        .withColumn("gaps", expr(gaps_sql))
        .groupBy(*request_stats.columns)
        .agg(concat_in_order("gaps", "block", ",").alias("missing_pages"))
        .withColumn("is_complete", expr("n_good > 0 AND missing_pages = ''"))
    )
