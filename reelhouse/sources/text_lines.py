"""Raw text files read as numbered lines, in file order, header lines set aside.

Spark reads a file in splits, each in file order. The lines of every split are
counted (a table with one row per split), and a running sum of the counts gives
each split its first number, so lines are neither sorted nor moved between
tasks. A file's first line is its header and is set aside.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.ids import line_id
from reelhouse.session import materialize


def line_scan(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``(line_no, line)`` for every line of the text files at ``path``; line_no from 0.

    A missing path gives no rows.
    """
    try:
        raw = spark.read.text(path)
    except AnalysisException:
        return spark.createDataFrame([], "line_no long, line string")
    # Stored, so that the counts and the lines come from the same splits.
    lines = materialize(raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    ), "text-lines")
    splits = lines.groupBy("_file", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_count"))
    # The first line of a file is that of its first split.
    skipped = (F.row_number().over(Window.partitionBy("_file").orderBy("_start")) == 1).cast("long") * int(header)
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_skipped", skipped).withColumn(
        "_before", F.coalesce(F.sum(F.col("_count") - F.col("_skipped")).over(before), F.lit(0)))
    place = F.col("_row") - F.col("_first") - F.col("_skipped")
    return lines.join(F.broadcast(splits), ["_file", "_start"]).where(place >= 0).select(
        (F.col("_before") + place).alias("line_no"), "line")


def id_scan(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, pid)`` of the usable ids of an id-list file (header skipped, first comma field)."""
    lines = line_scan(spark, path, header=True)
    return lines.select("line_no", line_id(F.col("line")).alias("pid")).where(F.col("pid").isNotNull())
