"""Multi-valued catalogue cells such as cast, director and genres.

A cell holds names separated by a pipe. Each name loses its leading spaces
only; trailing spaces and case are kept, so ``'Drama '`` and ``'Drama'`` are
different names. Empty names are dropped, and a name listed twice in one
cell stays listed twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(col: Column | str) -> Column:
    """Array of the cell's names; a null cell gives null (no tokens)."""
    c = F.col(col) if isinstance(col, str) else col
    # The pipe sits in a character class: a bare pipe is regex alternation.
    parts = F.split(c, "[|]")
    stripped = F.transform(parts, lambda t: F.regexp_replace(t, "^ +", ""))
    return F.filter(stripped, lambda t: t != F.lit(""))


def explode_tokens(df, col: str, alias: str):
    """One row per token occurrence of ``col``, named ``alias``."""
    return df.select(F.explode(split_tokens(col)).alias(alias))
