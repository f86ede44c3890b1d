"""Text matching and CSV parsing helpers."""

from collections.abc import Sequence
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)

from panelmill.functions.expressions import column

# Matches one field and its trailing comma, anchored to the previous match. Only a leading quote starts a quoted field.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),'
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)\r?|[^,\n]*+)'
_RECORD_PATTERN = rf"\G({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\n|\z)"
_QUOTED_PATTERN = r'\A"((?:[^"]++|"")*+)"'
# All characters that lowercase to a different character in the ASCII range.
_UPPERCASE_CHARS = ascii_uppercase + "\N{KELVIN SIGN}"


def is_in_ignore_case(text: Column | str, *candidates: str) -> Column:
    """Check whether the lowercased text is one of `candidates`.

    The first ``lower`` call in a JVM takes seconds to load Unicode case tables, so avoid it for ASCII candidates.
    """
    if all(map(str.isascii, candidates)):
        return translate(column(text), _UPPERCASE_CHARS, _UPPERCASE_CHARS.lower()).isin(
            *candidates
        )
    return lower(column(text)).isin(*candidates)


def matches_any(text: Column | str, patterns: Sequence[str]) -> Column:
    """Check whether the text contains a match for any of the regular expressions, ignoring case."""
    if not patterns:
        return lit(False)
    return column(text).rlike(
        "(?iu)" + "|".join(f"(?:{pattern})" for pattern in patterns)
    )


def split_csv_records(csv_text: Column | str) -> Column:
    """Split CSV text into records on line feeds, except those inside a properly closed quoted field."""
    return regexp_extract_all(column(csv_text), lit(_RECORD_PATTERN), 1)


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quoted field is unterminated.

    ``from_csv`` requires one schema for all rows, so it can't parse lines from files with different headers.
    """
    line = column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        array_join(fields, ",") == line, fields
    )


def csv_quote(value: Column | str) -> Column:
    """Format a value as a CSV field, quoting it if it is empty or contains a comma, quote or line break."""
    text = column(value).cast("string")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'\A\z|[,"\r\n]'), quoted).otherwise(text)


def csv_unquote(field: Column | str) -> Column:
    """Unquote and unescape a field returned by `split_csv_fields`."""
    field = column(field)
    unquoted = replace(
        regexp_replace(field, _QUOTED_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
