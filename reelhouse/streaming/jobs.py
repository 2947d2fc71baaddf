"""Structured Streaming jobs that survive restarts.

Each job reads Parquet files as they arrive in a folder, keeps its progress
in a checkpoint folder, and writes through ``foreachBatch`` in a way that is
safe to replay: a micro-batch that is run again after a crash rewrites the
same output instead of adding to it.

- Attempt records are appended to the table of record once per attempt_id.
  Copies are dropped by a streaming deduplication whose state (the seen
  attempt ids) lives in the checkpoint; each micro-batch writes its own
  partition (``_batch``), so a replay replaces rather than appends. The
  state grows with the number of distinct attempt ids, a few bytes each,
  spread over the state store partitions.
- Outcome counts per run and status are a table of changes, one partition per
  micro-batch. The attempts of each fetch are streaming state, without their
  bodies. A micro-batch gets only the fetches it touches from there, compares
  their statuses before and after, and writes by how much each count changes.
  The state grows with the number of attempts; for more than fits in memory, set
  ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
- Genre counts are a streaming aggregation whose state lives in the
  checkpoint; every micro-batch writes the full running totals as its own
  partition and readers take the latest one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.functions.tokens import split_tokens
from reelhouse.operators.outcomes import OK, attempt_kind, fetch_statuses
from reelhouse.schemas import ATTEMPT_COLUMNS, ATTEMPT_SCHEMA

BATCH_COL = "_batch"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Stream the table ``name`` of ``data_dir``, whether it is one Parquet file or a folder of them."""
    # A streaming source takes a folder or a pattern, and the pattern also matches a single file.
    return read_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema)


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder``, which may be a path pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _stored(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _record_schema() -> StructType:
    return StructType(list(ATTEMPT_SCHEMA.fields)).add(BATCH_COL, "long")


def write_batch_partition(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write a micro-batch as partitions ``run_id=<r>/_batch=<id>``; a replayed batch replaces them."""
    (batch.select(*ATTEMPT_COLUMNS).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", BATCH_COL).parquet(table_dir))


def first_deliveries(source: DataFrame) -> DataFrame:
    """The stream without re-delivered copies: the first row of each attempt_id.

    The seen attempt ids are kept in the streaming state store, which is part
    of the checkpoint and is rolled back with it, so a replayed micro-batch
    emits exactly the rows it emitted before.
    """
    return source.dropDuplicates(["attempt_id"])


def read_attempt_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table of record written by :func:`ingest_attempts`, without the batch column."""
    return _stored(spark, table_dir, _record_schema()).select(*ATTEMPT_COLUMNS)


def ingest_attempts(source: DataFrame, table_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start the attempt ingest stream: every attempt_id stored once, restart-safe."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, batch_id, table_dir)

    writer = first_deliveries(source).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _attempts_so_far(source: DataFrame) -> DataFrame:
    """Per fetch that a micro-batch touches: all its attempts until now, each with the time of its micro-batch.

    Both times are the start of a micro-batch as the checkpoint records it, so they are
    the same when it is run again. A body only matters for whether it answers OK.
    """
    ok = attempt_kind(F.col("http_status"), F.col("error_type"), F.col("body")) == OK
    entry = F.struct("run_id", "attempt_id", "attempt", "http_status", "error_type",
                     F.when(ok, F.lit("{}")).alias("body"), F.current_timestamp().alias("arrived"))
    return (source.select("fetch_id", entry.alias("entry")).groupBy("fetch_id")
            .agg(F.collect_set("entry").alias("attempts")).withColumn("now", F.current_timestamp()))


def outcome_changes(touched: DataFrame) -> DataFrame:
    """By how much a micro-batch changes the number of fetches per ``run_id`` and ``status``."""
    others = {f.name: F.lit(None).cast(f.dataType) for f in ATTEMPT_SCHEMA.fields}
    rows = touched.select("fetch_id", "now", F.inline("attempts"))
    rows = rows.withColumns({c: v for c, v in others.items() if c not in rows.columns})
    after, before = fetch_statuses(rows), fetch_statuses(rows.where("arrived != now"))
    both = after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
    return both.groupBy("run_id", "status").agg(F.sum("n").alias("n")).where("n != 0")


def maintain_outcome_counts(source: DataFrame, counts_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream keeping (run_id, status) fetch counts current as attempts arrive."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the statuses before and after both need it, and its state must be updated once
        try:
            (outcome_changes(batch).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH_COL).parquet(counts_dir))
        finally:
            batch.unpersist()

    writer = (_attempts_so_far(source).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_outcome_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The current number of fetches per ``run_id`` and ``status``: the sum of all changes."""
    schema = StructType().add("run_id", "long").add("status", "string").add("n", "long").add(BATCH_COL, "long")
    changes = _stored(spark, counts_dir, schema)
    return changes.groupBy("run_id", "status").agg(F.sum("n").alias("n")).where("n != 0")


def maintain_genre_counts(source: DataFrame, counts_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the streaming genre count; the running totals are rewritten each micro-batch."""
    counts = (source.select(F.explode(split_tokens("genres")).alias("genre"))
              .groupBy("genre").agg(F.count(F.lit(1)).alias("n")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch writes the full running totals as its own partition.
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(counts_dir))

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_genre_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The running genre totals of the latest micro-batch."""
    stored = _stored(spark, counts_dir, StructType().add("genre", "string").add("n", "long").add(BATCH_COL, "long"))
    latest = stored.agg(F.max(BATCH_COL)).first()[0]
    return stored.where(F.col(BATCH_COL) == latest).select("genre", "n")

