"""Strict numeric parsing.

The library always represents missing values as null. Spark sorts NaN above every number and propagates it
through sums, so NaN and infinite values are converted to null on ingestion.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, when

from panelmill.functions.expressions import column

# Spark's casts also accept whitespace, "NaN", "1d" and hexadecimal, so validate text with a regex before casting.
YEAR_PATTERN = r"\A[0-9]{4}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(column(number)) < math.inf


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = column(number)
    return when(is_finite(number), number)


def finite_log(number: Column | str) -> Column:
    """Return the natural log of a finite, positive number, otherwise null."""
    return log(finite_or_null(number))


def is_year(text: Column | str) -> Column:
    """Check whether the text is exactly four ASCII digits, rejecting values such as ``2017Q1`` or ``2017.0``."""
    return column(text).rlike(YEAR_PATTERN)


def parse_year(text: Column | str) -> Column:
    """Parse four ASCII digits as an integer year. Return null for any other input."""
    text = column(text)
    return when(is_year(text), text.try_cast("int"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent. ``n/a`` or ``1,204.5`` return null."""
    text = column(text)
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
