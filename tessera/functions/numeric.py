"""Numeric parsing of raw text fields, kept inside Spark's code-generated expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign, digits with at most one decimal point, and an optional
# exponent, up to the very end of the text. Empty text, 'nan', 'inf' and thousands separators are not numbers.
NUMERIC_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(c) -> Column:
    """True when the space-trimmed text is a plain decimal number; False for null."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMERIC_PATTERN), F.lit(False))


def parse_numeric(c) -> Column:
    """The value of a numeric text field as a double, or null when it is not numeric.

    Casting alone would accept 'nan', 'Infinity' or '1d', which are not numbers here.
    """
    return F.when(is_numeric(c), F.trim(_col(c)).try_cast("double"))
