"""Jobs of the text operators: each reads the given tables whole and returns its result.

Every job takes ``(spark, data_dir)``. The operators have wider results (texts,
spans, files); the jobs derive compact columns from them that can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    arrow_tokens, bytepair, compression, decontamination, html_text, jaccard, language, outliers, passages,
    ranking, secrets,
)
from reelhouse.llm.tables import in_training_part
from reelhouse.sources.tables import read_table


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, rule failures and robust-distance verdict of every document."""
    return outliers.quality_rules(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark passage, with the item and the place."""
    return decontamination.contaminated(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of every document; ``n_live`` belong to one or two owners only."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.attach_secrets(docs, secrets.find_secrets(docs))

    def joined(only: list[str] | None = None):
        spans = F.filter("found", lambda s: s["kind"].isin(only)) if only else F.col("found")
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in secrets.BASE_KINDS],
        F.sha2(joined(list(secrets.BASE_KINDS)), 256).alias("base_sha256"), joined().alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = compression.fit_quality_model(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return compression.score_quality(docs, model).select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of every document, linked at a similarity of 0.9 or more."""
    return jaccard.linked_groups(read_table(spark, data_dir, "documents"))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow token sequences and describe each one as read back."""
    docs = read_table(spark, data_dir, "documents")
    return arrow_tokens.read_sequences(arrow_tokens.write_sequences(docs, arrow_tokens.tokenizer_file()))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    return bytepair.round_trip(read_table(spark, data_dir, "documents"), bytepair.rank_file())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier one, and a digest of the rest."""
    kept = passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    return language.predict_language(docs, language.fit_language_model(docs)).select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "lang_pred", "score", "rejected")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return html_text.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-matching documents for each benchmark item, among all documents."""
    return ranking.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
