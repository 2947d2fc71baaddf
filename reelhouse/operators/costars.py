"""How many shared films separate cast members: a breadth-first search over the catalogue.

The graph has cast members on one side and distinct cast lists on the other. Each
level goes from the members reached last to their cast lists and on to everybody
listed there, so a list of n names costs n links, never n * n pairs. Lists once
reached leave the table, and the search ends when a level finds nobody new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.tokens import split_tokens
from reelhouse.operators.catalog import top_tokens
from reelhouse.session import materialize, work_dir


def cast_links(film_rows: DataFrame) -> DataFrame:
    """``(cast_list, cast_member)`` for each member of each distinct cast list."""
    lists = film_rows.select(F.array_sort(F.array_distinct(split_tokens("cast_names"))).alias("members")).distinct()
    # Numbered in a step of its own: beside an explode, each member would get a number.
    numbered = lists.withColumn("cast_list", F.monotonically_increasing_id())
    return numbered.select("cast_list", F.explode("members").alias("cast_member"))


def distances_from(links: DataFrame, start: DataFrame) -> DataFrame:
    """``(cast_member, distance)`` of everybody whom chains of ``links`` join with ``start``."""
    spark = links.sparkSession
    folder = work_dir(spark, "costar-levels")
    level = 0
    start.select("cast_member").distinct().write.parquet(f"{folder}/distance={level}")
    # A list with one member leads nowhere.
    shared = links.groupBy("cast_list").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    open_links = materialize(links.join(shared.select("cast_list"), "cast_list"), "open-cast-lists")
    while True:
        latest = spark.read.parquet(f"{folder}/distance={level}")
        if latest.isEmpty():
            break
        touched = materialize(open_links.join(latest, "cast_member", "left_semi").select("cast_list").distinct(), "reached-cast-lists")
        # A list is open until its first member is reached, so it holds only members of this level and new ones.
        found = open_links.join(touched, "cast_list", "left_semi").select("cast_member").distinct()
        level += 1
        found.join(latest, "cast_member", "left_anti").write.parquet(f"{folder}/distance={level}")
        open_links = materialize(open_links.join(touched, "cast_list", "left_anti"), "open-cast-lists")
    return spark.read.schema("cast_member string, distance int").parquet(folder)


def costar_distances(film_rows: DataFrame) -> DataFrame:
    """Every cast member's distance from the one listed most often; null where no chain of films leads."""
    links = materialize(cast_links(film_rows), "cast-links")
    reached = distances_from(links, top_tokens(film_rows, "cast_names", "cast_member"))
    return links.select("cast_member").distinct().join(reached, "cast_member", "left")
