"""Numeric parsing of catalogue text and exact rounding.

The catalogue export stores money and ratings as free text: plain decimals,
integers, exponent notation, words such as ``unknown``, ``NaN`` and ``N/A``.
A text counts as a number only when, trimmed of spaces, it is a decimal
literal with an optional sign, fraction and exponent. Everything else becomes
SQL null, so no word or NaN can slip through a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal literal: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent. NaN, Infinity and hex forms do not match.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact type used for money sums: 28 integer digits and 10 fraction digits.
EXACT_MONEY = "decimal(38,10)"


def _trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def is_number_text(col: Column | str) -> Column:
    """True when the text is a decimal literal after trimming spaces."""
    return F.coalesce(_trimmed(col).rlike(DECIMAL_LITERAL), F.lit(False))


def parse_number(col: Column | str) -> Column:
    """The text as a double, or null when it is not a decimal literal."""
    t = _trimmed(col)
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def parse_exact(col: Column | str) -> Column:
    """The text as an exact decimal, for sums that must not drift.

    Digits after the tenth decimal place are rounded away, halves away from zero. A
    number with more than 28 whole digits raises an error, so that no amount is left
    out silently. Zero is zero with any exponent, and so is a number too small for a double.
    """
    t = _trimmed(col)
    zero = F.when(t.try_cast("double") == 0, F.lit(0).cast(EXACT_MONEY))
    value = F.coalesce(t.try_cast(EXACT_MONEY), zero)
    too_large = F.raise_error(F.concat(F.lit("amount out of range: "), t))
    return F.when(t.rlike(DECIMAL_LITERAL), F.when(value.isNull(), too_large).otherwise(value))


def round_half_even(col: Column | str) -> Column:
    """Nearest whole number, halves to even, as a long."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, 0).cast("long")


def not_number_text(col: Column | str) -> Column:
    """True for non-null text that is not a number (null text is not flagged)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~is_number_text(c)
