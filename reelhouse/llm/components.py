"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``); one root per component.

    In each pass every node joins the neighbour (or itself) that comes first in
    an order drawn anew for the pass, and links within a merged node vanish. A
    constant share of the nodes is expected to go in each pass, also along long
    chains, so the number of passes grows with the logarithm of the longest one.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.xxhash64("b", F.lit(turn))
        first = both.groupBy("a").agg(F.min_by("b", order).alias("b"), F.min(order).alias("o"))
        own = F.xxhash64("a", F.lit(turn))
        step = materialize(first.select(F.col("a").alias("node"), F.when(F.col("o") < own, F.col("b")).otherwise(
            F.col("a")).alias("next")), "contraction")
        if roots is None:
            roots = step.withColumnRenamed("next", "root")
        else:
            moved = step.select(F.col("node").alias("root"), "next")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        roots = materialize(roots, "roots")
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("next", end)
        links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                            .distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
