"""Parsers for raw HTTP responses, stored one per row. A ``body`` may be JSON, an error page, truncated or null."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from panelmill.functions.json_text import (
    parse_json_array,
    is_valid_json,
    json_array_size,
    extract_json_path,
)
from panelmill.operators.columns import with_expensive_column


@dataclass(frozen=True)
class RecordPath:
    """The JSON path to a response's records, and whether a single object is treated as a one-element array."""

    path: str
    lone_object: bool


def decode_records(
    responses: DataFrame, location: RecordPath, record_type: str, **extra_cols: Column
) -> DataFrame:
    """Explode each parseable body into one row per ``record`` with a zero-based ``record_no``, and drop the body.

    `extra_cols` defines additional columns to extract from the body, evaluated once per response, not per record.
    """
    for name, expr in {
        **extra_cols,
        "_listed": extract_json_path("body", location.path),
    }.items():
        responses = with_expensive_column(responses, name, expr)
    records = posexplode(
        parse_json_array("_listed", record_type, location.lone_object)
    ).alias("record_no", "record")
    return responses.select("*", records).drop("body", "_listed")


def count_records(responses: DataFrame, location: RecordPath) -> DataFrame:
    """Add ``n_records``, counting records regardless of their schema. The count is 0 for an unparseable body."""
    extracted = with_expensive_column(
        responses, "_listed", extract_json_path("body", location.path)
    )
    return extracted.withColumn(
        "n_records", json_array_size("_listed", location.lone_object)
    ).drop("_listed")


def classify_responses(responses: DataFrame, location: RecordPath) -> DataFrame:
    """Add ``n_records`` and a ``status``: ``ok``, ``missing``, ``empty`` or ``malformed``."""
    status = (
        when(col("n_records") > 0, "ok")
        .when(col("body").isNull(), "missing")
        .when(is_valid_json("body"), "empty")
        .otherwise("malformed")
    )
    return count_records(responses, location).withColumn("status", status)
