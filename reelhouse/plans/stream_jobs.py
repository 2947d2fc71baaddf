"""Streaming jobs over the stored tables, run until the available files are processed.

Each job streams the table from ``data_dir``, keeps its
checkpoint and output below a fresh folder of the shared checkpoint location,
and returns the output table once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import ATTEMPT_SCHEMA, FILM_SCHEMA
from reelhouse.session import work_dir
from reelhouse.streaming import jobs as sj


def streaming_attempt_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the attempt log into the table of record, each attempt_id once."""
    out = out_dir or work_dir(spark, "streaming_attempt_ingest")
    source = sj.table_stream(spark, data_dir, "fetch_attempts", ATTEMPT_SCHEMA)
    sj.ingest_attempts(source, f"{out}/attempts", f"{out}/checkpoint").awaitTermination()
    return sj.read_attempt_table(spark, f"{out}/attempts")


def streaming_outcome_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the attempt log and keep per-run status counts current."""
    out = out_dir or work_dir(spark, "streaming_outcome_counts")
    source = sj.table_stream(spark, data_dir, "fetch_attempts", ATTEMPT_SCHEMA)
    sj.maintain_outcome_counts(source, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return sj.read_outcome_counts(spark, f"{out}/counts")


def streaming_genre_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the catalogue and keep genre listing counts current."""
    out = out_dir or work_dir(spark, "streaming_genre_counts")
    source = sj.table_stream(spark, data_dir, "film_rows", FILM_SCHEMA)
    sj.maintain_genre_counts(source, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return sj.read_genre_counts(spark, f"{out}/counts")
