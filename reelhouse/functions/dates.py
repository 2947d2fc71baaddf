"""Two-digit-year release dates and their sortable keys.

A release date is recognised only as ``M/D/YY``: one or two digits, a slash,
one or two digits, a slash and exactly two digits, filling the whole value.
The key is ``YYYY-MM-DD`` zero-padded, with years below the pivot in the
2000s and the rest in the 1900s. There is no calendar check, so impossible
dates such as 13/45/99 keep a key (1999-13-45) and sort by its text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value M/D/YY; \z anchors at the true end (``$`` would allow a final newline).
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"

# Two-digit years below this value belong to the 2000s.
CENTURY_PIVOT = 25


def is_mdy(col: Column) -> Column:
    return F.coalesce(col.rlike(MDY_PATTERN), F.lit(False))


def first_date_text(cols: Sequence[Column]) -> Column:
    """The first value, in column order, that is a whole M/D/YY date."""
    return F.coalesce(*[F.when(is_mdy(c), c) for c in cols])


def iso_date_key(col: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """``YYYY-MM-DD`` for an M/D/YY text, null for anything else."""
    month = F.regexp_extract(col, MDY_PATTERN, 1)
    day = F.regexp_extract(col, MDY_PATTERN, 2)
    yy = F.regexp_extract(col, MDY_PATTERN, 3)
    century = F.when(yy.cast("int") < pivot, F.lit("20")).otherwise(F.lit("19"))
    key = F.concat_ws("-", F.concat(century, yy), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(is_mdy(col), key)


def release_key(cols: Sequence[Column], pivot: int = CENTURY_PIVOT) -> Column:
    """Sortable key from the first column holding an M/D/YY date."""
    return iso_date_key(first_date_text(cols), pivot)
