"""Product prices over all crawls, as periods in which a price stayed the same.

Observations are numbered in the order of product and time, so that neighbours
have neighbouring numbers. An observation that differs from the one before it
starts a period, which ends where the next one starts. All joins are on those
numbers: a product seen in a third of all observations is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.batches import stored_items
from reelhouse.operators.ordering import with_sequence
from reelhouse.operators.outcomes import extract_products
from reelhouse.session import materialize


def price_observations(batch_files: DataFrame, attempts: DataFrame) -> DataFrame:
    """One ``(id, seen_at, price)`` per product and time.

    Stored items are seen when their file was written, fetched products when they
    were requested. At one time a fetched product counts before a stored one, then
    the larger fetch_id, or the larger file name and the later position. Items
    without id, price or time are left out.
    """
    no = F.lit(None)
    stored = stored_items(batch_files).select("id", F.col("written_at").alias("seen_at"), "price", F.struct(
        F.lit(0).alias("fetched"), no.cast("long").alias("fetch_id"), F.col("file_name"), F.col("position")).alias("rank"))
    fetched = extract_products(attempts).select("id", F.col("requested_at").alias("seen_at"), "price", F.struct(
        F.lit(1).alias("fetched"), F.col("fetch_id"), no.cast("string").alias("file_name"), no.cast("int").alias("position")).alias("rank"))
    return stored.unionByName(fetched).dropna(subset=["id", "seen_at", "price"]).groupBy("id", "seen_at").agg(
        F.max_by("price", "rank").alias("price"))


def price_periods(observations: DataFrame) -> DataFrame:
    """``id``, ``valid_from``, ``valid_to`` (null for the latest), ``price`` and ``observations`` of every period."""
    seen = materialize(with_sequence(observations, ["id", "seen_at"], "n"), "price-observations")
    before = seen.select((F.col("n") + 1).alias("n"), F.col("id").alias("_id"), F.col("price").alias("_price"))
    same = F.col("_id").eqNullSafe(F.col("id")) & F.col("_price").eqNullSafe(F.col("price"))
    starts = materialize(with_sequence(seen.join(before, "n", "left").where(~same).drop("_id", "_price"), ["n"], "period"),
                         "price-periods")
    after = starts.select((F.col("period") - 1).alias("period"), F.col("id").alias("_id"), F.col("seen_at").alias("_from"),
                          F.col("n").alias("_n"))
    end = F.coalesce("_n", F.lit(seen.count() + 1))
    return starts.join(after, "period", "left").select(
        "id", F.col("seen_at").alias("valid_from"), F.when(F.col("_id") == F.col("id"), F.col("_from")).alias("valid_to"),
        "price", (end - F.col("n")).alias("observations"))
