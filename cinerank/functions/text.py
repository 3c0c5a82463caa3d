"""Column helpers for text fields: stripping, missing markers, number parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are safe under ANSI mode (no cast can raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of raw lines: space, tab, carriage
# return, newline, form feed and vertical tab.
EDGE_SPACE_CHARS = " \t\r\n\f\u000b"

# A decimal number: optional sign, digits with an optional point and fraction
# (or a point and fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer: optional sign and digits. (``\z`` anchors at the very end, so a
# trailing line break never passes.)
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Markers that mean "no value" in the raw files.
MISSING_MARKERS = ("", "NULL")


def strip(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(EDGE_SPACE_CHARS))


def null_if_missing(c: Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """Null when the value is exactly one of ``markers`` (by default empty or NULL)."""
    return F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(c)


def parse_decimal(c: Column) -> Column:
    """Trimmed text read as a double; anything that is not a plain decimal is null.

    NaN, infinity and words give null, as do numbers too large for a double.
    """
    t = F.trim(c)
    d = t.try_cast("double")
    ok = t.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(ok, d)


def parse_whole_number(c: Column, dtype: str = "bigint") -> Column:
    """Trimmed text read as an integer, accepting whole decimals such as ``1994.0``.

    A fractional or unparseable value, or one out of range for ``dtype``, is null.
    Text of digits alone is read exactly; a double would change large ids.
    """
    t, d = F.trim(c), parse_decimal(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype)).when(d == F.floor(d), d.try_cast(dtype))


def parse_integer(c: Column, dtype: str = "bigint") -> Column:
    """Text of an integer (optional sign and digits only) as ``dtype``, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(dtype))


def parse_decimal_comma(c: Column) -> Column:
    """A number written with a decimal comma: every comma becomes a point first."""
    return parse_decimal(F.translate(c, ",", "."))
