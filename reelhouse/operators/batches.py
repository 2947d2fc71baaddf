"""Stored product batches: scan, completed ids, resume point and batch placement.

The batch store holds numbered JSON array files of up to ``batch_size``
products. A run continues where the store left off: an open (partly filled)
highest batch is topped up first, then new batches follow. A file that is not
a JSON array is unreadable; it contributes no items, but its number is never
reused, so an unreadable batch is not overwritten by new products.

Batch contents are parsed with Spark's VARIANT functions; each file is one
row, so parsing is spread over the tasks and bounded by the batch size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.ids import ledger_id
from reelhouse.functions.products import (
    INTEGER_TYPES, number_field, parse_json, string_field, variant_kind,
)
from reelhouse.functions.text import batch_index, batch_name, batch_number, is_batch_file
from reelhouse.operators.ordering import with_sequence
from reelhouse.schemas import BATCH_SIZE


def batch_file_view(batch_files: DataFrame) -> DataFrame:
    """Batch files with their number, readability and element count."""
    parsed = batch_files.where(is_batch_file(F.col("file_name"))).select(
        "file_name", "written_at", "content",
        F.try_variant_get(parse_json(F.col("content")), "$", "array<variant>").alias("_items"))
    return parsed.select("file_name", "written_at", "content", "_items",
                         batch_index(F.col("file_name")).alias("batch"),
                         F.col("_items").isNotNull().alias("readable"),
                         F.size("_items").alias("n_items"))


def batch_file_index(batch_files: DataFrame) -> DataFrame:
    """Every stored file with its batch number and canonical name."""
    b = batch_number(F.col("file_name"))
    canonical = batch_name(b)
    return batch_files.select(
        "file_name", b.alias("batch"), canonical.alias("canonical_name"),
        (~canonical.eqNullSafe(F.col("file_name"))).alias("renamed"))


def counted_batches(batch_files: DataFrame) -> DataFrame:
    """One file per batch number: the most recently written one."""
    v = batch_file_view(batch_files).where(F.col("batch").isNotNull())
    best = F.max_by(F.struct("file_name", "written_at", "readable", "n_items"),
                    F.struct("written_at", "file_name"))
    return v.groupBy("batch").agg(best.alias("f")).select("batch", "f.*")


def _item_fields(e: Column) -> list[Column]:
    idf = F.variant_get(e, "$.id", "variant")
    images = F.try_variant_get(e, "$.images_url", "array<variant>")
    urls = F.transform(images, lambda u: F.when(variant_kind(u) == "STRING", F.try_variant_get(u, "$", "string")))
    return [
        F.when(variant_kind(idf).isin(*INTEGER_TYPES), F.try_variant_get(idf, "$", "bigint")).alias("id"),
        string_field(e, "name").alias("name"),
        string_field(e, "url_key").alias("url_key"),
        number_field(e, "price").alias("price"),
        string_field(e, "description").alias("description"),
        F.coalesce(urls, F.array().cast("array<string>")).alias("images_url"),
    ]


def all_items(batch_files: DataFrame) -> DataFrame:
    """One row per item of every readable batch file, null items included.

    Columns: file_name, batch, written_at, position (1-based), is_null, id, name,
    url_key, price, description, images_url.
    """
    v = batch_file_view(batch_files).where("readable")
    exploded = v.select("file_name", "batch", "written_at", F.posexplode("_items").alias("pos0", "e"))
    return exploded.select("file_name", "batch", "written_at", (F.col("pos0") + 1).cast("int").alias("position"),
                           F.coalesce(F.is_variant_null(F.col("e")), F.lit(True)).alias("is_null"), *_item_fields(F.col("e")))


def stored_items(batch_files: DataFrame) -> DataFrame:
    """The items of every readable batch file that are not null, with the columns of ``all_items`` but ``is_null``."""
    return all_items(batch_files).where(~F.col("is_null")).drop("is_null")


def unreadable_files(batch_files: DataFrame) -> DataFrame:
    """Names of batch files whose content is not a JSON array."""
    return batch_file_view(batch_files).where(~F.col("readable")).select("file_name", "written_at")


def stored_ids(batch_files: DataFrame) -> DataFrame:
    """Distinct integer ids of stored items."""
    return stored_items(batch_files).where(F.col("id").isNotNull()).select(F.col("id").alias("pid")).distinct()


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose untrimmed pid is a plain number, pid as a long."""
    pid = ledger_id(F.col("pid"))
    return ledger.select("row_no", pid.alias("pid"), "status").where(F.col("pid").isNotNull())


def completed_ids(batch_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every finished id: stored, in the ledger, or both."""
    stored = stored_items(batch_files).where(F.col("id").isNotNull()).select(
        F.col("id").alias("pid"), F.lit(True).alias("s"), F.lit(False).alias("l"))
    failed = ledger_rows(ledger).select("pid", F.lit(False).alias("s"), F.lit(True).alias("l"))
    flags = stored.unionByName(failed).groupBy("pid").agg(F.bool_or("s").alias("s"), F.bool_or("l").alias("l"))
    source = F.when(F.col("s") & F.col("l"), "both").when(F.col("s"), "stored").otherwise("ledger")
    return flags.select("pid", source.alias("source"))


def completed_count(batch_files: DataFrame, ledger: DataFrame) -> DataFrame:
    return completed_ids(batch_files, ledger).agg(F.count(F.lit(1)).alias("n"))


def resume_point(batch_files: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """One row: next_batch, fill, unreadable, plus open_file (the open batch's file).

    The highest numbered file decides. If it is readable and short, it is the
    open batch and ``fill`` is its element count; otherwise numbering goes on
    after it. With no numbered file the next batch is 1.
    """
    v = batch_file_view(batch_files)
    top = F.max_by(F.struct("batch", "readable", "n_items", "file_name"),
                   F.when(F.col("batch").isNotNull(), F.struct("batch", "written_at", "file_name")))
    agg = v.agg(top.alias("t"), F.count_if(~F.col("readable")).alias("unreadable"))
    is_open = F.coalesce(F.col("t.readable") & (F.col("t.n_items") < batch_size), F.lit(False))
    return agg.select(
        F.when(F.col("t.batch").isNull(), F.lit(1))
        .when(is_open, F.col("t.batch")).otherwise(F.col("t.batch") + 1).cast("int").alias("next_batch"),
        F.when(is_open, F.col("t.n_items")).otherwise(F.lit(0)).cast("int").alias("fill"),
        F.col("unreadable").cast("int").alias("unreadable"),
        F.when(is_open, F.col("t.file_name")).alias("open_file"),
    )


def highest_batch(batch_files: DataFrame) -> DataFrame:
    """The files with the highest batch number, which alone decide the ``resume_point``.

    Names tell which they are, so no other file's content is read.
    """
    number = batch_index(F.col("file_name"))
    return batch_files.where(number == F.lit(batch_files.agg(F.max(number)).first()[0]))


def sealed_ids(batch_files: DataFrame, open_file: str | None) -> DataFrame:
    """Distinct stored ids found in some readable file other than the open batch's file."""
    items = stored_items(batch_files).where(F.col("id").isNotNull())
    if open_file is not None:
        items = items.where(F.col("file_name") != F.lit(open_file))
    return items.select(F.col("id").alias("pid")).distinct()


def place_in_batches(df: DataFrame, order: list[Column | str], start_batch: int = 1, fill: int = 0,
                     batch_size: int = BATCH_SIZE) -> DataFrame:
    """Number rows in ``order`` and cut them into batches after ``fill`` used slots.

    g = fill + seq; batch = start + floor((g - 1) / size); position = (g - 1) mod size + 1.
    """
    seq = with_sequence(df, order, "_seq")
    g = F.col("_seq") + F.lit(fill)
    return (seq.withColumn("batch", (F.lit(start_batch) + F.floor((g - 1) / batch_size)).cast("int"))
            .withColumn("position", (((g - 1) % batch_size) + 1).cast("int"))
            .drop("_seq"))


def new_products(ok_fetches: DataFrame, completed: DataFrame) -> DataFrame:
    """OK fetches of ids not yet completed, one per pid (the smallest fetch_id)."""
    pending = ok_fetches.join(completed.select("pid"), "pid", "left_anti")
    return pending.groupBy("pid").agg(F.min("fetch_id").alias("fetch_id"))


def duplicate_stored_products(batch_files: DataFrame) -> DataFrame:
    items = stored_items(batch_files).where(F.col("id").isNotNull())
    return (items.groupBy(F.col("id").alias("pid"))
            .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("batch")).alias("batches"))
            .where(F.col("copies") > 1))


def stored_ledger_conflicts(batch_files: DataFrame, ledger: DataFrame) -> DataFrame:
    failed = ledger_rows(ledger).groupBy("pid").agg(F.array_sort(F.collect_set("status")).alias("statuses"))
    return failed.join(stored_ids(batch_files), "pid", "left_semi")


def batch_elapsed(batch_files: DataFrame) -> DataFrame:
    """Seconds between each counted batch's write and that of the next smaller batch.

    Batches are ranked densely and each is joined to its predecessor's rank,
    so no window has to see all batches in one task.
    """
    b = counted_batches(batch_files).select("batch", "written_at")
    ranked = with_sequence(b, [F.col("batch")], "_r")
    prev = ranked.select((F.col("_r") + 1).alias("_r"), F.col("written_at").alias("_prev_at"))
    secs = F.expr("timestampdiff(MICROSECOND, _prev_at, written_at)") / F.lit(1e6)
    return ranked.join(prev, "_r", "left").select("batch", "written_at", secs.cast("double").alias("seconds"))


# Exception classes of failures that are worth fetching again: timeouts and dropped connections.
TRANSIENT_FAILURES = [
    "TimeoutError", "ServerDisconnectedError", "ClientConnectorError", "ClientPayloadError", "ClientOSError",
]


def transient_failures_to_retry(batch_files: DataFrame, ledger: DataFrame,
                                transient: list[str] = TRANSIENT_FAILURES) -> DataFrame:
    """Ledger ids whose every ledger entry is a transient FAIL and that no batch stores.

    One row per id: how many ledger rows it has and its sorted distinct labels.
    """
    labels = [f"FAIL ({c})" for c in transient]
    rows = ledger_rows(ledger).select("pid", "status", F.col("status").isin(labels).alias("t"))
    per = rows.groupBy("pid").agg(F.count(F.lit(1)).alias("entries"), F.bool_and(F.coalesce("t", F.lit(False))).alias("all_t"),
                                  F.array_sort(F.collect_set("status")).alias("statuses"))
    return (per.where("all_t").drop("all_t")
            .join(stored_ids(batch_files), "pid", "left_anti")
            .select("pid", "entries", "statuses"))
