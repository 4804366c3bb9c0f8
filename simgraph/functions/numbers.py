"""Number parsing and formatting expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with a point as separator, an optional sign and an optional exponent.
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Non-finite values that exported weights may hold.
SPECIAL_NUMBERS = ("NaN", "Infinity", "+Infinity", "-Infinity")


def decimal_literal(value: float | int | str) -> Column:
    """An exact decimal literal, so thresholds compare without binary rounding."""
    return F.lit(Decimal(str(value)))


def parse_number(text: Column) -> Column:
    """The double a number text denotes, surrounding white space ignored.

    Accepts a decimal with a point, an optional sign and exponent, and the words
    NaN and Infinity.  Anything else (``n/a``, a decimal comma) and null give null.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    numeric = trimmed.rlike(NUMBER_PATTERN) | trimmed.isin(*SPECIAL_NUMBERS)
    return F.when(numeric, trimmed.try_cast("double"))


def shortest_text(value: Column) -> Column:
    """The shortest decimal text that reads back as the double, with a point.

    ``1.0``, ``0.75``, ``0.7142857142857143``; very small or large magnitudes use
    an exponent.
    """
    return value.cast("string")
