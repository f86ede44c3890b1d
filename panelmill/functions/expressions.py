"""Helpers for safely embedding column names and Python values in Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, get, lit, transform


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: Column | str) -> Column:
    """Return the top-level column with exactly this name. A Column argument is returned unchanged."""
    return name if isinstance(name, Column) else col(quoted(name))


def double_sql(number: float) -> str:
    """Format a number as a SQL double constant without losing precision."""
    return f"double('{float(number)!r}')"


def string_literal_sql(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given type, sent as one JSON string and constant-folded at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return get(transform(array(value), lambda bound: body(bound)), 0)
