"""Strict, typed parsing of JSON strings. A node with an unexpected structure returns null instead of raising.

The variant type is deliberately avoided. Spark 4.1 decodes its strings with the JVM's default charset, which
silently corrupts accented names on any cluster node whose locale isn't UTF-8.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get_json_object,
    json_array_length,
    lit,
    regexp_replace,
    transform,
    when,
)

from panelmill.functions.expressions import column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_in_array(text: Column) -> Column:
    return concat(lit("["), text, lit("]"))


def _is_fully_parsed(text: Column) -> Column:
    """Check that parsing reaches a trailing sentinel field, since Spark ignores content after the first JSON value."""
    wrapped = concat(lit('{"text":'), text, lit(',"reached_the_end":true}'))
    return from_json(wrapped, "reached_the_end boolean", _STRICT_JSON_OPTIONS)[
        "reached_the_end"
    ].eqNullSafe(True)


def is_valid_json(text: Column | str) -> Column:
    """Check whether the entire text is exactly one standard JSON value."""
    text = column(text)
    return _is_fully_parsed(text) & json_array_length(_wrap_in_array(text)).eqNullSafe(
        1
    )


def extract_json_path(document: Column | str, path: str) -> Column:
    """Extract the raw JSON at a path. Return null for a truncated or malformed document, even with a valid prefix."""
    document = column(document)
    # A wildcard path preserves string quotes, so a string can't be mistaken for a number or an array. It fails on
    # unpaired surrogates, so fall back to an indexed path rather than lose the whole response.
    attempts = [
        get_json_object(_wrap_in_array(document), root + path.removeprefix("$"))
        for root in ("$[*]", "$[0]")
    ]
    return when(_is_fully_parsed(document), coalesce(*attempts))


def parse_json_string(value: Column | str) -> Column:
    """Unquote and unescape a JSON string."""
    return get_json_object(column(value), "$")


def parse_json_int(value: Column | str) -> Column:
    """Parse an integer-valued JSON number as an int."""
    return regexp_replace(column(value), r"\.0+\z", "").try_cast("int")


def parse_json_array(
    value: Column | str, record_type: str, allow_single_object: bool = True
) -> Column:
    """Parse a JSON array of structs. With `allow_single_object`, treat a bare object as a one-element array.

    Spark rejects the whole array if any element isn't an object, so fall back to parsing each element separately.
    """
    value = column(value)
    per_element = transform(
        from_json(value, "array<string>"),
        lambda element: from_json(element, record_type),
    )
    records = coalesce(from_json(value, f"array<{record_type}>"), per_element)
    return records if allow_single_object else when(value.startswith("["), records)


def json_array_size(value: Column | str, allow_single_object: bool = True) -> Column:
    """Return the size of the `parse_json_array` result, or 0 if there is none, without decoding the elements."""
    value = column(value)
    size = coalesce(json_array_length(value), lit(0))
    return (
        when(value.startswith("{"), 1).otherwise(size) if allow_single_object else size
    )
