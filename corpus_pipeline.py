"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes the documents that its predecessor kept and returns them with
the same columns; the last one returns token ids. ``run`` writes the result of a
stage to the shared work folder before the next stage reads it, so a lost
executor never sends the pipeline back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bytepair, compression, decontamination, jaccard, secrets
from reelhouse.llm.tables import likely_among, surely_not_among, without
from reelhouse.session import materialize
from reelhouse.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that compress like the texts labelled good."""
    model = compression.fit_quality_model(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return compression.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its runs of five words.

    Of rows that repeat an id and its text, one stays.
    """
    groups = materialize(jaccard.linked_groups(docs, size=5, percent=80), "near-duplicate-groups")
    by_id = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    dropped = materialize(by_id.where("not first").select("doc_id"), "near-duplicate-ids")
    kept = without(docs.where("doc_id is not null"), dropped, "doc_id")
    repeated = materialize(by_id.where("first and n > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = likely_among(kept, repeated, "doc_id").join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, repeated, "doc_id").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    leaks = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return without(docs, materialize(leaks.select("doc_id").distinct(), "leaking-ids"), "doc_id")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials that only one or two owners have; widely copied examples stay."""
    # The other columns travel in a struct, where their names can't clash with any that the scan adds.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"),
                         F.xxhash64("text").alias("text_key"))
    found = materialize(secrets.find_secrets(docs), "found-secrets")
    # Only texts that may hold a secret meet the spans; the others are never shuffled.
    marked = secrets.attach_secrets(likely_among(packed, found, "text_key"), found)
    clean = marked.withColumn("text", secrets.masked(F.col("text"), F.col("found"))).drop("found").unionByName(
        surely_not_among(packed, found, "text_key"))
    columns = {c: F.col("others")[c] for c in others} | {c: F.col(c) for c in ("doc_id", "text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return clean.select(*[columns[c].alias(c) for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bytepair.encode(docs, bytepair.rank_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
