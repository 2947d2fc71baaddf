"""Product id parsing for id lists and the failure ledger.

Only ASCII digits that fit a signed 64-bit integer are ids. Signs, decimals,
exponents, non-ASCII digits, blanks and header text are rejected, so a bad
line can never turn into somebody else's product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole value made of ASCII digits only; \z so a trailing newline is not accepted.
ASCII_DIGITS = r"^[0-9]+\z"


def digits_to_long(col: Column) -> Column:
    """The value as a long when it is only ASCII digits and fits, else null."""
    return F.when(F.coalesce(col.rlike(ASCII_DIGITS), F.lit(False)), col.try_cast("long"))


def strip_whitespace(col: Column) -> Column:
    """Remove white space (spaces, tabs, carriage returns, ...) from both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def line_id(line: Column) -> Column:
    """Product id of an id-list line: the first comma field of the stripped line."""
    first = F.substring_index(strip_whitespace(line), ",", 1)
    return digits_to_long(first)


def ledger_id(pid_text: Column) -> Column:
    """Product id of a ledger row: the untrimmed pid text, digits only."""
    return digits_to_long(pid_text)
