"""Read and write folders of CSV files with headers, so that strings and numbers round-trip exactly."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    raise_error,
    row_number,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelmill.functions.expressions import column, typed_literal, quoted
from panelmill.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, finite_or_null
from panelmill.functions.text import (
    split_csv_fields,
    csv_quote,
    split_csv_records,
    csv_unquote,
)
from panelmill.operators.columns import with_expensive_column
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import CELLS, Indicator, Panel
from panelmill.operators.ranking import row_index_in_partition
from panelmill.runtime.frames import local_frame, get_shuffle_partitions
from panelmill.storage.csv_records import read_records

# RFC 4180 quoting. By default Spark would escape with backslashes, trim whitespace and lose quoted NUL characters.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "mode": "FAILFAST"}

# Each file of a stored panel is read by one task to avoid scanning for record boundaries, so files are limited to
# tens of megabytes.
_CELLS_PER_FILE = 2_000_000
# Spark's planning time grows superlinearly with the number of columns. Above this width, a panel's lines are
# serialized and parsed by a single expression instead, which produces the same files.
_SEPARATE_COLUMNS = 200

# Numeric types for schema inference. Mixed numeric types resolve to the widest; any other mix falls back to string.
_NUMBER_TYPES = ("int", "bigint", "double")
_NOT_A_NUMBER = r"\A(?i:[+-]?(?:nan|inf|infinity))\z"


def write_csv(df: DataFrame, path: str, folder_per: Sequence[str] = ()) -> None:
    """Write a new folder of CSV files, each with a header. Nulls are written as empty fields.

    `folder_per` lists the partition columns, whose values go into the subfolder names instead of the files.
    """
    writer = df.write.options(
        **_DIALECT, maxRecordsPerFile=max(1, _CELLS_PER_FILE // len(df.columns))
    )
    writer.partitionBy(*folder_per).csv(str(path), header=True, lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with headers, using one task per split even if fields contain line breaks.

    Empty fields and non-finite numbers become null, the code ``NA`` stays a string, and blank lines are skipped. Every
    file's header is validated against the schema. Without a schema, column names come from the first file, and types
    (int, bigint, double, boolean or string) are inferred from all rows in an extra pass. An unclosed quote, a wrong
    field count or a type mismatch raises an error that names the file and record. See `read_records` for `line_end`.
    """
    records = read_records(spark, path, line_end).where("record != ''")
    unquoted = transform(split_csv_fields("record"), csv_unquote)
    raw_values = when(col("record").contains('"'), unquoted).otherwise(
        split("record", ",")
    )
    records = with_expensive_column(records, "texts", raw_values).drop("record")
    if schema is None:
        titles, schema = _infer_header_and_schema(records)
    else:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        titles = schema.names

    def error(reason: str) -> Column:
        return raise_error(
            format_string("Record %d of %s %s", "record_no", "file._path", lit(reason))
        )

    def cast_field(index: int, field: StructField) -> Column:
        value = text = nullif(get("texts", index), lit(""))
        if not isinstance(field.dataType, StringType):
            reason = f"has no {field.dataType.simpleString()} under {field.name!r}"
            value = coalesce(
                text.try_cast(field.dataType), when(text.isNotNull(), error(reason))
            )
        return (
            finite_or_null(value) if isinstance(field.dataType, DoubleType) else value
        ).alias(field.name)

    is_header = col("record_no") == 1
    is_data = (
        when(col("texts").isNull(), error("leaves a quote open"))
        .when(
            is_header & (col("texts") != typed_literal(titles, "array<string>")),
            error(f"is not the header {titles}"),
        )
        .when(
            array_size("texts") != len(titles),
            error(f"does not have {len(titles)} fields"),
        )
        .otherwise(~is_header)
    )
    partition_cols = [
        col("file")[name].alias(name)
        for name in records.schema["file"].dataType.names[1:]
    ]
    return records.where(is_data).select(
        *[cast_field(i, field) for i, field in enumerate(schema)], *partition_cols
    )


def _infer_header_and_schema(records: DataFrame) -> tuple[list[str], StructType]:
    """Return the first file's header and the inferred schema, in which empty or duplicate names get an index suffix."""
    text = col("col")
    inferred_type = (
        when((col("record_no") == 1) | (text == ""), None)
        .when(text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull(), "int")
        .when(
            text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), "bigint"
        )
        .when(text.rlike(f"{DECIMAL_PATTERN}|{_NOT_A_NUMBER}"), "double")
        .when(lower(text).isin("true", "false"), "boolean")
        .otherwise("string")
    )
    fields = records.select("file._path", "record_no", posexplode("texts"))
    header = when(col("record_no") == 1, struct("_path", "col")).alias("header")
    by_column = (
        fields.select("pos", header, inferred_type.alias("kind"))
        .distinct()
        .groupBy("pos")
    )
    profiles = sorted(
        by_column.agg(F.min("header")["col"].alias("title"), collect_set("kind"))
        .dropna()
        .collect()
    )
    title_counts = Counter(row.title.lower() for row in profiles)
    ddl_fields = []
    for index, title, types in profiles:
        name = (
            title
            if title and title_counts[title.lower()] == 1
            else f"{title or '_c'}{index}"
        )
        if types and set(types) <= set(_NUMBER_TYPES):
            types = [max(types, key=_NUMBER_TYPES.index)]
        ddl_fields.append(f"{quoted(name)} {types[0] if len(types) == 1 else 'string'}")
    return [row.title for row in profiles], (
        StructType.fromDDL(", ".join(ddl_fields)) if profiles else StructType()
    )


def write_csv_lines(
    df: DataFrame, line: Column, titles: Sequence[str], path: str
) -> None:
    """Write preformatted lines to a new folder of CSV files. The header `titles` may be empty or duplicated.

    Row order is preserved and there is no shuffle. An empty DataFrame produces a single header-only file.
    """
    header = _header(titles)
    rows_per_file = max(1, _CELLS_PER_FILE // len(titles))
    lines = df.select(
        line.alias("line"), row_index_in_partition().alias("place")
    ).select(
        concat(
            when(col("place") % rows_per_file == 0, f"{header}\n").otherwise(""), "line"
        )
    )
    if df.isEmpty():
        lines = local_frame(df.sparkSession, [(header,)], "line string")
    lines.write.option("maxRecordsPerFile", rows_per_file).text(str(path))


def _header(titles: Sequence[str]) -> str:
    return ",".join(title and '"' + title.replace('"', '""') + '"' for title in titles)


def write_panel(panel: Panel, path: str) -> None:
    """Write a panel as CSV with its indicator names in the header, partitioned by ``year`` if it has that column."""
    titles = [*panel.id_columns, *(indicator.name for indicator in panel.indicators)]
    partition_col = "in_year"
    while partition_col in map(str.lower, titles):
        partition_col += "_"
    partition_cols = [partition_col] if "year" in panel.id_columns else []
    df = panel.frame.withColumns(dict.fromkeys(partition_cols, col("year")))
    if len(titles) <= _SEPARATE_COLUMNS:
        write_csv(panel.with_frame(df).titled(), path, partition_cols)
        return

    header = f"{_header(titles)}\n"
    values = array_join(panel.dense().cast("array<string>"), ",", "")
    n_buckets = get_shuffle_partitions(df.sparkSession)
    rows_per_file = max(1, _CELLS_PER_FILE // len(titles))
    bucket = pmod(xxhash64(*map(column, panel.id_columns)), lit(n_buckets)).alias(
        "bucket"
    )
    lines = df.select(
        *partition_cols,
        bucket,
        concat_ws(",", *map(csv_quote, panel.id_columns), values).alias("line"),
    )
    numbered = lines.withColumn(
        "row_no",
        row_number().over(Window.partitionBy(*partition_cols, "bucket").orderBy("line"))
        - 1,
    )
    with_part = numbered.withColumn(
        "part", expr(f"row_no div {rows_per_file} * {n_buckets} + bucket")
    )
    csv_text = concat(
        when(col("row_no") % rows_per_file == 0, header).otherwise(""), "line"
    )
    output = with_part.sortWithinPartitions(*partition_cols, "part", "row_no").select(
        *partition_cols, "part", csv_text
    )
    output.write.partitionBy(*partition_cols, "part").text(str(path))


def read_panel(
    spark: SparkSession,
    folders: list[str],
    ids: StructType,
    indicators: Sequence[Indicator],
) -> Panel:
    """Read the output of `write_panel`. Columns are matched by position, since some names are ambiguous to Spark.

    Spark logs a warning that the header differs from the schema, which is expected here.
    """
    if len(ids) + len(indicators) <= _SEPARATE_COLUMNS:
        schema = StructType(
            [
                *ids,
                *(
                    StructField(f"_{ordinal}", DoubleType())
                    for ordinal in range(len(indicators))
                ),
            ]
        )
        wide_df = spark.read.options(**_READ_OPTIONS).csv(
            folders, schema, header=True, lineSep="\n"
        )
        # CSV can't distinguish an empty string from null, and IDs are never null.
        return Panel(
            Panel.from_columns(wide_df, indicators).frame.fillna(""), tuple(indicators)
        )
    files = spark.read.text(folders, wholetext=True, recursiveFileLookup=True)
    lines = files.select(posexplode(split_csv_records("value"))).where(
        "pos > 0 AND col != ''"
    )
    id_cols = [
        csv_unquote(get("fields", i)).cast(field.dataType).alias(field.name)
        for i, field in enumerate(ids)
    ]
    cells = expr(
        f"transform(slice(fields, {len(ids) + 1}, {len(indicators)}), text -> double(nullif(text, '')))"
    )
    parsed = with_expensive_column(
        with_expensive_column(lines, "fields", split_csv_fields("col")), CELLS, cells
    )
    return Panel.from_arrays(parsed.select(*id_cols, CELLS), indicators)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV files into the same format as `sources.csv_exports.file_lines`; ``file_id`` is the path.

    Files are read in splits, and a multiline record counts as one line.
    """
    lines = read_records(spark, path).selectExpr(
        "file._path AS file_id", "record_no AS line_no", "record AS line"
    )
    lines = with_expensive_column(
        lines.where("line_no = 1 OR line != ''"), "fields", split_csv_fields("line")
    )
    headers = Lookup(
        lines.where("line_no = 1").select(
            "file_id", transform("fields", csv_unquote).alias("titles")
        )
    )
    return headers.join(lines, ["file_id"], row_key="line_no")
