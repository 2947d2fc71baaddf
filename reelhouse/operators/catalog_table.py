"""The keyed product table: versioned merges of stored and newly fetched products.

The table is split by a hash of the id into ``PARTS`` parts, each in folders
``part=<p>/version=<n>`` of which the highest version counts. A merge compares
the candidates with the table's rows and writes a new version only of parts in
which a product is new or beaten. Every row keeps the rank it won with, so later
merges use the same rule, and merging the same input again writes nothing.

Winner rule: a newly fetched product beats a stored one; among new ones the
later requested_at wins, then the larger fetch_id; among stored ones the
higher batch number wins (files without a number lowest), then the later
position.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import materialize

PRODUCT_COLUMNS = ["id", "name", "url_key", "price", "description", "images_url"]

PARTS = 64

RANK_TYPE = "struct<new:int,t:timestamp_ntz,f:bigint,b:int,p:int>"


def stored_candidates(items: DataFrame) -> DataFrame:
    """Stored batch items (with ids) as merge candidates."""
    rank = F.struct(F.lit(0).alias("new"), F.lit(None).cast("timestamp_ntz").alias("t"),
                    F.lit(None).cast("long").alias("f"), F.coalesce("batch", F.lit(-1)).alias("b"),
                    F.col("position").alias("p"))
    return items.where(F.col("id").isNotNull()).select(*PRODUCT_COLUMNS, F.lit("stored").alias("source"),
                                                       rank.cast(RANK_TYPE).alias("_rank"))


def new_candidates(products: DataFrame) -> DataFrame:
    """Newly fetched products (with ids, requested_at and fetch_id) as merge candidates."""
    rank = F.struct(F.lit(1).alias("new"), F.col("requested_at").alias("t"), F.col("fetch_id").alias("f"),
                    F.lit(None).cast("int").alias("b"), F.lit(None).cast("int").alias("p"))
    return products.where(F.col("id").isNotNull()).select(*PRODUCT_COLUMNS, F.lit("new").alias("source"),
                                                          rank.cast(RANK_TYPE).alias("_rank"))


def read_products(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table's current rows with their part and its version; null when there is no table."""
    try:
        stored = spark.read.parquet(table_dir)
    except AnalysisException:
        return None
    # Part and version are folder names: at most PARTS rows are broadcast.
    latest = stored.groupBy("part").agg(F.max("version").alias("version"))
    return stored.join(F.broadcast(latest), ["part", "version"])


def merge_products(spark: SparkSession, table_dir: str, candidates: DataFrame) -> DataFrame:
    """Merge candidates into the table; write the parts that change and return the merged table."""
    best = F.max_by(F.struct(*PRODUCT_COLUMNS[1:], "source", "_rank"), F.col("_rank")).alias("w")
    winners = candidates.groupBy("id").agg(best).select("id", "w.*")
    current = read_products(spark, table_dir)
    version = 1
    if current is not None:
        known = current.select("id", F.col("_rank").cast(RANK_TYPE).alias("_old"))
        winners = winners.join(known, "id", "left").where(F.col("_old").isNull() | (F.col("_rank") > F.col("_old"))).drop("_old")
    changed = materialize(winners.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")), "changed-products")
    parts = [r.part for r in changed.select("part").distinct().collect()]  # at most PARTS
    if current is not None and parts:
        version = current.agg(F.max("version")).first()[0] + 1
        kept = current.where(F.col("part").isin(parts)).join(changed.select("id"), "id", "left_anti")
        changed = changed.unionByName(kept.drop("version"))
    if parts or current is None:
        (changed.withColumn("version", F.lit(version)).repartition("part")
         .write.mode("append").partitionBy("part", "version").parquet(table_dir))
    merged = read_products(spark, table_dir)
    return (changed if merged is None else merged).drop("part", "version")
