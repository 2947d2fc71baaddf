"""Large CSV files read by many tasks, although values may span lines.

Spark splits such a file only if every line is a record. Here it is read as plain
lines, in pieces. A line break lies inside a value exactly if an odd number of
quotes comes before it. So the quotes of each piece are counted, and a running sum
over the pieces, one row each, tells every piece how it starts. Lines that
belong to one record are then put together, and each record is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.schemas import FILM_SCHEMA
from reelhouse.session import materialize
from reelhouse.sources.catalog_csv import RECORD_OPTIONS, without_marks


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, its place (piece and row) and its number of quotes."""
    text = spark.read.option("lineSep", "\n").text(path)
    row = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
                        row.alias("row"), F.col("value").alias("line"))
    return materialize(lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))), "csv-lines")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every ``record`` of the files at ``path``, without each file's header line."""
    lines = _lines(spark, path)
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # One row per piece of a file.
    pieces = lines.groupBy("file", "piece").agg(F.sum("quotes").alias("n")).select(
        "file", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # A piece is no larger than Spark's input splits, so it fits a task.
    so_far = Window.partitionBy("file", "piece").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.struct("piece", "row")
    opens = (F.col("before") + F.sum("quotes").over(so_far) - F.col("quotes")) % 2 == 0
    marked = lines.join(F.broadcast(pieces), ["file", "piece"]).withColumn("opens", opens)
    marked = materialize(marked.withColumn("record_at", F.last(F.when(F.col("opens"), place), ignorenulls=True).over(so_far)), "csv-marked-lines")
    # A record that began in an earlier piece: the last one that opened before this piece.
    last = marked.groupBy("file", "piece").agg(F.max("record_at").alias("at")).select(
        "file", "piece", F.max("at").over(earlier).alias("open_before"))
    headers = marked.groupBy("file").agg(F.min(place).alias("header"))
    data = marked.join(F.broadcast(headers), "file").where(place != F.col("header"))
    whole = F.col("opens") & (F.col("quotes") % 2 == 0)
    spread = data.where(~whole).join(F.broadcast(last), ["file", "piece"]).groupBy(
        "file", F.coalesce("record_at", "open_before").alias("at")).agg(F.array_sort(F.collect_list(F.struct("piece", "row", "line"))).alias("lines"))
    records = data.where(whole).select(F.col("line").alias("record")).unionByName(
        spread.select(F.array_join("lines.line", "\n").alias("record")))
    return records.where(F.col("record") != "")


def read_split_csv(spark: SparkSession, path: str, schema: StructType = FILM_SCHEMA, sep: str = ",") -> DataFrame:
    """The rows that ``catalog_csv.read_csv`` gives, read by many tasks even from a single file.

    Lines end with a line feed; quotes inside values are doubled. Rows come in no particular order.
    """
    parsed = csv_records(spark, path).select(F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), {**RECORD_OPTIONS, "sep": sep}).alias("r"))
    return without_marks(parsed.select("r.*"), schema)
