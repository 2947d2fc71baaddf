"""Dense 1..n numbering in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order key and sorted inside each
partition; each partition is counted (a table with one row per partition), a
running sum of those counts gives every partition its offset, and the offset
is broadcast back. The partitioned rows are stored once and read for both steps:
range boundaries are sampled, so a second shuffle could cut elsewhere. Every row then gets offset + its index in the partition.
The count table's size is the partition count, never the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize

_PART = "_seq_part"
_LOCAL = "_seq_local"
_COUNT = "_seq_count"
_OFFSET = "_seq_offset"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_ranges(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` dealt into sorted ranges of ``order``, with each row's range and its place in it."""
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    return (
        df.repartitionByRange(_partition_count(df, partitions), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id = (partition << 33) + index within the partition.
        .withColumn(_LOCAL, F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )


def first_in_order(df: DataFrame, key: str, limit: int, span: int = 1 << 16) -> DataFrame:
    """The ``limit`` rows with the smallest ``key``, a whole number, without ordering the others.

    Rows are counted per stretch of ``span`` keys. Only the stretch in which the
    limit falls is ordered, to find the last key; the rest is a plain filter.
    Of rows tied at the last key, as many as fit are kept.
    """
    if limit < 1:
        return df.where(F.lit(False))
    stretch = F.floor(F.col(key) / span)
    running = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(running), F.lit(0)))
    last = counts.where((F.col("before") < limit) & (F.col("before") + F.col("n") >= limit)).first()
    if last is None:
        return df
    within = df.where(stretch == last.stretch).groupBy(key).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    left = limit - last.before
    end = within.where((F.col("before") < left) & (F.col("before") + F.col("n") >= left)).first()
    if end.before + end.n == left:
        return df.where(F.col(key) <= end[key])
    return df.where(F.col(key) < end[key]).unionByName(df.where(F.col(key) == end[key]).limit(left - end.before))


def with_sequence(df: DataFrame, order: Sequence[Column | str], name: str = "seq",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which should be a total order.

    Rows tied on the whole order key may be numbered either way round. The rows
    come back in no particular order.
    """
    ranged = materialize(in_ranges(df, order, partitions), "numbered-rows")
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_COUNT).over(running), F.lit(0)).alias(_OFFSET))
    return (
        # A left join: a partition without an offset would show as a null number, never a lost row.
        ranged.join(F.broadcast(offsets), _PART, "left")
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + 1)
        .drop(_PART, _LOCAL, _OFFSET)
    )
