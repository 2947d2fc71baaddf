"""The product batch store and the failure ledger as folders of files.

A batch store folder holds one sub-folder per batch file name
(``file_name=products_007.json``) with one text file: the batch's JSON array.
Writing touched batches uses dynamic partition overwrite, so a rewritten open
batch replaces its old file in one commit and every other batch file is left
as it is. Reading the store gives the same shape as the ``batch_files`` table.

The failure ledger is a folder of CSV part files. An empty ledger first gets a
file with nothing but the header line ``pid,status/error``; all other files hold
data only. Readers take every line as data and drop header lines by the
plain-number rule for pids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_HEADER = ("pid", "status/error")


def write_batches(batches: DataFrame, store_dir: str, version: str | None = None) -> None:
    """Write ``(file_name, content)`` rows, replacing only the batch files present.

    With ``version`` (a column such as ``run_id``), each version is kept in its
    own partition, so the state before any version can be read back.
    """
    parts = ([version] if version else []) + ["file_name"]
    (batches.select("content", *parts)
     .repartition(*parts)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts)
     .text(store_dir))


def read_batch_store(spark: SparkSession, store_dir: str, version: str | None = None,
                     before: int | None = None) -> DataFrame:
    """``(file_name, written_at, content)`` for every batch file in the store.

    For a versioned store, each file's latest version (below ``before`` if
    given) is returned.
    """
    fields = [T.StructField("content", T.StringType())]
    if version:
        fields.append(T.StructField(version, T.LongType()))
    fields.append(T.StructField("file_name", T.StringType()))
    try:
        raw = (spark.read.schema(T.StructType(fields)).option("wholetext", "true").option("basePath", store_dir)
               .text(store_dir))
    except AnalysisException:
        return spark.createDataFrame([], "file_name string, written_at timestamp_ntz, content string")
    written = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    rows = raw.select("file_name", written.alias("written_at"), "content", *([version] if version else []))
    if version:
        if before is not None:
            rows = rows.where(F.col(version) < before)
        latest = F.max_by(F.struct("written_at", "content"), F.col(version))
        rows = rows.groupBy("file_name").agg(latest.alias("v")).select("file_name", "v.written_at", "v.content")
    return rows


def _has_rows(spark: SparkSession, path: str) -> bool:
    """Whether the folder exists and holds at least one line."""
    try:
        return spark.read.text(path).limit(1).count() > 0
    except AnalysisException:
        return False


def _write_ledger(rows: DataFrame, ledger_dir: str, partition: str | None, replace: bool) -> None:
    """Write ``pid``, ``status`` and the partition column as CSV without a header."""
    writer = rows.write.mode("overwrite" if replace else "append").option("partitionOverwriteMode", "dynamic")
    writer = writer.partitionBy(partition) if partition else writer
    writer.option("header", "false").option("quote", '"').option("escape", '"').csv(ledger_dir)


def append_ledger(rows: DataFrame, ledger_dir: str) -> bool:
    """Append ``(pid, status)`` rows to the ledger; returns whether anything was written.

    The header line is written only into an empty ledger; nothing is written
    when there are no rows.
    """
    spark = rows.sparkSession
    if rows.limit(1).count() == 0:
        return False
    empty = not _has_rows(spark, ledger_dir)
    if empty:
        _write_ledger(spark.createDataFrame([LEDGER_HEADER], "pid string, status string").coalesce(1), ledger_dir, None, False)
    _write_ledger(rows.select(F.col("pid").cast("string").alias("pid"), "status"), ledger_dir, None, False)
    return True


def write_ledger_rows(rows: DataFrame, ledger_dir: str, partition: str) -> None:
    """Replace the ledger part of each ``partition`` value present in ``rows`` (replay-safe).

    The header line has a part of its own, 0, written when the ledger is empty.
    """
    spark = rows.sparkSession
    if rows.limit(1).count() == 0:
        return
    if not _has_rows(spark, ledger_dir):
        header = spark.createDataFrame([(*LEDGER_HEADER, 0)], f"pid string, status string, {partition} long")
        _write_ledger(header.coalesce(1), ledger_dir, partition, True)
    _write_ledger(rows.select(F.col("pid").cast("string").alias("pid"), "status", partition), ledger_dir, partition, True)


def read_ledger(spark: SparkSession, ledger_dir: str, partition: str | None = None,
                before: int | None = None) -> DataFrame:
    """Every ledger line as ``(pid, status)`` text, header lines included.

    For a ledger written by :func:`write_ledger_rows`, ``before`` keeps only
    the parts whose ``partition`` value is below it.
    """
    fields = [T.StructField("pid", T.StringType()), T.StructField("status", T.StringType())]
    if partition:
        fields.append(T.StructField(partition, T.LongType()))
    reader = spark.read.schema(T.StructType(fields)).option("header", "false").option("quote", '"') \
        .option("escape", '"')
    try:
        rows = reader.csv(ledger_dir)
    except AnalysisException:
        return spark.createDataFrame([], "pid string, status string")
    if partition and before is not None:
        rows = rows.where(F.col(partition) < before)
    return rows.select("pid", "status", *([partition] if partition else []))
