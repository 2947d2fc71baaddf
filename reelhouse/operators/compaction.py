"""Repair of a product store: one item per product, in full batches, with a reason for each item left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import batch_name
from reelhouse.operators.batches import all_items, place_in_batches
from reelhouse.schemas import BATCH_SIZE
from reelhouse.session import materialize

NULL_ITEM, NO_ID, REPEATED = "null item", "no integer id", "repeated"


def judged_items(batch_files: DataFrame) -> DataFrame:
    """Every item of the readable files with the ``reason`` to drop it, null for those that stay.

    Of several items with one id, that of the highest batch number stays (files
    without a number rank lowest), then that of the larger file name, then the later one.
    """
    # The number tells items of repeated rows apart; storing them keeps it the same for both uses.
    items = materialize(all_items(batch_files).withColumn("_n", F.monotonically_increasing_id()), "store-items")
    rank = F.struct(F.coalesce("batch", F.lit(-1)).alias("batch"), "file_name", "position", "_n")
    best = items.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(rank)["_n"].alias("_best"))
    reason = (F.when(F.col("is_null"), NULL_ITEM).when(F.col("id").isNull(), NO_ID)
              .when(F.col("_n") != F.col("_best"), REPEATED))
    return items.join(best, "id", "left").withColumn("reason", reason).drop("_n", "_best")


def packed(products: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The products as batch files ``(file_name, content)``: JSON arrays in the order of ids, all full but the last."""
    placed = place_in_batches(products, ["id"], batch_size=batch_size)
    item = F.to_json(F.struct("id", "name", "url_key", "price", "description", "images_url"), {"ignoreNullFields": "false"})
    files = placed.groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("position", item.alias("json")))).alias("items"))
    return files.select(batch_name(F.col("batch")).alias("file_name"),
                        F.concat(F.lit("["), F.array_join("items.json", ","), F.lit("]")).alias("content"))
