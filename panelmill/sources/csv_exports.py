"""Parsing and export of wide CSV files, each with its own header.

Files stored as table rows (``file_id``, ``body``) are parsed in the task that reads them, which avoids joining
their headers back. `storage.csv_files.read_csv_lines` reads files from a directory into the same schema as
`file_lines`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    nullif,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelmill.functions.expressions import typed_literal
from panelmill.functions.numbers import INTEGER_PATTERN, parse_decimal, parse_year
from panelmill.functions.text import split_csv_fields, csv_quote, csv_unquote
from panelmill.operators.columns import with_expensive_column
from panelmill.operators.latest import latest_per_key
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import Indicator, Panel, encode_indicators
from panelmill.operators.partitions import KeyStatistics
from panelmill.operators.ranking import number_rows
from panelmill.runtime.frames import ensure_min_partitions
from panelmill.runtime.scratch import pin
from panelmill.settings import GDP, GDP_PER_CAPITA, SUPPLY, SURVEY
from panelmill.storage.csv_files import write_csv_lines

FIELD_ORDER = ("file_id", "line_no", "column_no")

# Ordered from narrowest to widest. A column is inferred as the widest type among its fields.
COLUMN_TYPES = ["empty", "integer", "double", "string"]

# Header of the cross-section column that separates the survey columns from the supply-side columns.
SUPPLY_YEAR_TITLE = "Year"


def file_lines(files: DataFrame) -> DataFrame:
    """Return one row per header or non-empty ``line``, with ``line_no``, raw ``fields`` and the file's ``titles``.

    Fields keep their quotes. Fields and titles are null if their source line has an unclosed quote.
    """
    bodies = ensure_min_partitions(
        files.select("file_id", "body").where("body != ''"), "file_id"
    )
    with_lines = with_expensive_column(bodies, "lines", split("body", r"\r?\n"))
    parsed = with_expensive_column(
        with_lines, "titles", transform(split_csv_fields(col("lines")[0]), csv_unquote)
    )
    lines = parsed.selectExpr("file_id", "titles", "posexplode(lines) AS (place, line)")
    with_fields = with_expensive_column(
        lines.where("place = 0 OR line != ''"), "fields", split_csv_fields("line")
    )
    return with_fields.selectExpr(
        "file_id", "titles", "place + 1 AS line_no", "line", "fields"
    )


def _well_formed_lines(files: DataFrame) -> DataFrame:
    """Return the `file_lines` rows that have no unclosed quotes and the same field count as the header."""
    return file_lines(files).where("array_size(fields) = array_size(titles)")


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field, with its ``column_no``, ``title`` and ``text``."""
    return lines.selectExpr("*", "posexplode(fields) AS (place, field)").withColumns(
        {
            "column_no": expr("place + 1"),
            "title": expr("get(titles, place)"),
            "text": csv_unquote("field"),
        }
    )


def panel_cells(files: DataFrame) -> DataFrame:
    """Unpivot the non-empty indicator fields of wide panel files to long format.

    The expected columns are an optional row index with an empty header, the entity, the year and the indicators.
    """
    lines = (
        _well_formed_lines(files)
        .where("line_no > 1")
        .withColumn("entity_place", expr("int(titles[0] = '')"))
    )
    keyed = lines.withColumns(
        {
            "entity": nullif(csv_unquote(expr("get(fields, entity_place)")), lit("")),
            "year": parse_year(csv_unquote(expr("get(fields, entity_place + 1)"))),
        }
    )
    cells = _explode_fields(keyed).where("place > entity_place + 1 AND text != ''")
    return cells.withColumn("value", parse_decimal("text")).selectExpr(
        "file_id",
        "line_no",
        "column_no",
        "entity",
        "year",
        "title AS indicator",
        "value",
    )


def validate_lines(lines: DataFrame, needs_entity: bool = True) -> DataFrame:
    """Add ``entity``, ``year`` and a rejection ``reason`` (null if valid) to the output of `file_lines`.

    Lines missing trailing fields are flagged ``is_short`` but stay valid, with those fields treated as empty.
    A year may end in ``.0``.
    """
    with_offset = lines.withColumn("entity_place", expr("int(get(titles, 0) = '')"))
    year = regexp_replace(
        csv_unquote(expr("get(fields, entity_place + 1)")), r"\.0\z", ""
    )
    keyed = with_offset.withColumns(
        {
            "entity": csv_unquote(expr("get(fields, entity_place)")),
            "year": parse_year(year),
        }
    )
    reason_sql = f"""CASE
        WHEN titles IS NULL THEN 'open quote in the header'
        WHEN line_no = 1 THEN NULL
        WHEN fields IS NULL THEN 'open quote'
        WHEN array_size(fields) > array_size(titles) THEN 'too many fields'
        WHEN entity IS NULL OR entity = '' AND {needs_entity} THEN 'no entity'
        WHEN year IS NULL THEN 'no valid year'
    END"""
    return keyed.selectExpr(
        "*",
        f"{reason_sql} AS reason",
        "array_size(fields) < array_size(titles) AS is_short",
    )


def checkpoint_validated_lines(validated: DataFrame) -> DataFrame:
    """Checkpoint the output of `validate_lines`.

    Titles are stored once per file, and the raw ``line`` is kept only for invalid or short lines.
    """
    compact_columns = {
        "header_id": xxhash64("file_id", "titles"),
        "titles": expr("if(line_no = 1, titles, NULL)"),
        "line": expr("if(reason IS NOT NULL OR is_short, line, NULL)"),
    }
    lines = pin(validated.withColumns(compact_columns))
    headers = Lookup(
        lines.where("line_no = 1").select("header_id", "titles").distinct()
    )
    return headers.join(
        lines.drop("titles"), ["header_id"], "left", row_key="line_no"
    ).select(*validated.columns)


def build_panel(validated: DataFrame, entity_col: str, source: Column) -> Panel:
    """Build a panel from the valid lines of `validate_lines`, ordering indicators by first appearance in a header.

    Each cell takes its last numeric value by file, line and column; empty or non-numeric fields never overwrite it.
    `source` may depend on a column's index (``place``) in ``titles``, and is null for non-indicator columns.
    """
    valid_lines = validated.where("reason IS NULL")

    def explode_indicators(lines: DataFrame) -> DataFrame:
        fields = _explode_fields(lines).withColumns(
            {"source": source, "indicator": col("title")}
        )
        return fields.where("place > entity_place + 1 AND source IS NOT NULL")

    grouped_titles = explode_indicators(valid_lines.where("line_no = 1")).groupBy(
        "source", "indicator"
    )
    ordered_titles = sorted(
        grouped_titles.agg(F.min(struct(*FIELD_ORDER))).collect(),
        key=lambda row: row[-1],
    )
    indicators = [Indicator(row.source, row.indicator) for row in ordered_titles]
    data_lines = valid_lines.where("line_no > 1")
    cell_key = ["entity", "year", "ordinal"]
    parsed = with_expensive_column(
        explode_indicators(data_lines).where("field != ''"),
        "value",
        parse_decimal("text"),
    )
    values = encode_indicators(parsed.where("value IS NOT NULL"), indicators).select(
        *cell_key, "value", *FIELD_ORDER
    )
    key_stats = KeyStatistics(
        data_lines.select("entity", "year", explode("fields")), ["entity", "year"]
    )
    latest = key_stats.gather(
        values, lambda df: latest_per_key(df, cell_key, FIELD_ORDER)
    )
    return Panel.from_values(
        latest.drop(*FIELD_ORDER).withColumnRenamed("entity", entity_col), indicators
    )


def cross_section_of(validated: DataFrame, year: int) -> Panel:
    """Build one year's cross-section from validated lines, assigning each column a source by position.

    The expected columns are an optional row index, the country, the year, the survey indicators, ``Year``, the
    supply-side indicators and ``GDP per Capita``.
    """
    for (titles,) in (
        validated.where("line_no = 1").select("titles").distinct().collect()
    ):
        if (
            not titles
            or SUPPLY_YEAR_TITLE not in titles[2:]
            or titles[-1] != GDP_PER_CAPITA.name
        ):
            raise ValueError(
                f"A cross-section needs the columns {SUPPLY_YEAR_TITLE!r} and, last, {GDP_PER_CAPITA.name!r}"
            )
    pos_from_end = expr("array_size(titles) - place")
    divider_pos = array_position(reverse("titles"), SUPPLY_YEAR_TITLE)
    source = when(pos_from_end == 1, GDP).when(pos_from_end < col("divider"), SUPPLY)
    source = source.when(pos_from_end > col("divider"), SURVEY)
    panel = build_panel(
        validated.withColumn("divider", divider_pos), "country_name", source
    )
    return panel.with_frame(panel.frame.where(col("year") == year).drop("year"))


def export_cross_section(panel: Panel, year: int, path: str) -> None:
    """Write a cross-section to a new directory of CSV files in the `cross_section_of` layout, sorted by country name.

    The row index is zero-based. Empty columns are kept, text is preserved exactly, and numbers keep full precision.
    """
    by_source = {
        source: [item for item in panel.indicators if item.source == source]
        for source in (SURVEY, SUPPLY)
    }
    ordered = panel.arranged([*by_source[SURVEY], *by_source[SUPPLY], GDP_PER_CAPITA])
    names = [indicator.name for indicator in ordered.indicators]
    n_survey_cols = len(by_source[SURVEY])
    titles = [
        "",
        "country_name",
        "date",
        *names[:n_survey_cols],
        SUPPLY_YEAR_TITLE,
        *names[n_survey_cols:],
    ]
    indexed, _ = number_rows(ordered.frame, ["country_name"])
    df = with_expensive_column(indexed, "texts", ordered.dense().cast("array<string>"))
    year_lit = lit(f"{year:04d}")
    fields = concat(
        array((col("row_no") - 1).cast("string"), csv_quote("country_name"), year_lit),
        F.slice("texts", 1, n_survey_cols),
        array(year_lit),
        F.slice("texts", n_survey_cols + 1, len(names)),
    )
    write_csv_lines(df, array_join(fields, ",", ""), titles, path)


def cross_section_fields(lines: DataFrame) -> DataFrame:
    """Unpivot an exported cross-section to one row per ``country_name`` and subsequent column, keeping empty fields."""
    with_country = lines.where("line_no > 1").withColumn(
        "country_name", csv_unquote(get("fields", 1))
    )
    return (
        _explode_fields(with_country)
        .where("column_no > 2")
        .select(
            "country_name",
            "column_no",
            col("title").alias("column_name"),
            parse_decimal("text").alias("value"),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from all of its fields. Only empty fields count as missing."""
    type_index = (
        when(expr("line_no = 1 OR text = ''"), COLUMN_TYPES.index("empty"))
        .when(col("text").rlike(INTEGER_PATTERN), COLUMN_TYPES.index("integer"))
        .when(parse_decimal("text").isNotNull(), COLUMN_TYPES.index("double"))
        .otherwise(COLUMN_TYPES.index("string"))
    )
    return (
        _explode_fields(_well_formed_lines(files))
        .groupBy("file_id", "column_no", expr("title AS column_name"))
        .agg(
            expr("count_if(line_no > 1 AND text != '') AS n_filled"),
            expr("count_if(line_no > 1 AND text = '') AS n_empty"),
            typed_literal(COLUMN_TYPES, "array<string>")[F.max(type_index)].alias(
                "inferred_type"
            ),
        )
    )
