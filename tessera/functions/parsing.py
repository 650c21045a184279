"""Strict value checks for parsing raw text fields.

Casts in Spark trim blanks and accept forms such as ``NaN``; these checks
accept only plainly written numbers, so malformed fields can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_integer_text(col: Column) -> Column:
    """True when the text is a whole number that fits in a 32-bit int."""
    return col.rlike(INTEGER_TEXT) & col.try_cast("int").isNotNull()


def is_decimal_text(col: Column) -> Column:
    """True when the text is a plain decimal number (no blanks, no exponent)."""
    return col.rlike(DECIMAL_TEXT)


def to_int(col: Column) -> Column:
    """Text to int, null when it is not an int."""
    return col.try_cast("int")


def to_double(col: Column) -> Column:
    """Text to double, null when it is not a number."""
    return col.try_cast("double")
