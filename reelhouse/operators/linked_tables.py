"""The flat catalogue as linked tables of films, names and credits.

Names are numbered exactly: the distinct names get the numbers 1, 2, ... in a
distributed order, so two names never share one, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.tokens import split_tokens
from reelhouse.operators.ordering import with_sequence
from reelhouse.schemas import FILM_COLUMNS

# Kind of a credit: the column that lists it and what its names stand for. Cast members and directors are people.
LISTS = {
    "cast": ("cast_names", "person"),
    "director": ("director", "person"),
    "genre": ("genres", "genre"),
    "keyword": ("keywords", "keyword"),
    "company": ("production_companies", "company"),
}


def film_table(film_rows: DataFrame) -> DataFrame:
    """Each distinct combination of the columns that are not lists."""
    lists = {column for column, _ in LISTS.values()}
    return film_rows.select(*[c for c in FILM_COLUMNS if c not in lists]).distinct()


def credits(film_rows: DataFrame) -> DataFrame:
    """``film_id``, ``kind``, ``name``, its smallest ``position`` in a list and what it ``stands_for``."""
    lists = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(what).alias("stands_for"), split_tokens(column).alias("names"))
                      for kind, (column, what) in LISTS.items()])
    each = film_rows.select("film_id", F.explode(lists).alias("list")).select(
        "film_id", "list.kind", "list.stands_for", F.posexplode("list.names").alias("at", "name"))
    return each.groupBy("film_id", "kind", "stands_for", "name").agg((F.min("at") + 1).alias("position"))


def name_table(credit_rows: DataFrame) -> DataFrame:
    """``name_id``, what it ``stands_for`` and its ``name``, each once."""
    return with_sequence(credit_rows.select("stands_for", "name").distinct(), ["stands_for", "name"], "name_id")


def link_table(credit_rows: DataFrame, names: DataFrame) -> DataFrame:
    """``film_id``, ``kind``, ``name``, ``position`` and ``name_id`` of every credit."""
    return credit_rows.join(names, ["stands_for", "name"]).select("film_id", "kind", "name", "position", "name_id")
