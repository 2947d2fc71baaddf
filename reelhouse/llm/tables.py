"""Small steps that several text operators share."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize


def file_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1)) if "://" in path or path.startswith(
        "file:") else (pafs.LocalFileSystem(), path)


def text_rows(docs: DataFrame, id_col: str, text_col: str, **more: str) -> DataFrame:
    """``doc_id``, ``text`` and the columns in ``more`` (new name = old name), nothing else.

    Choosing them here keeps any other column of ``docs``, whatever its name,
    away from the columns that an operator adds.
    """
    quoted = {k: F.col(f"`{v}`") for k, v in {"doc_id": id_col, "text": text_col, **more}.items()}
    return docs.select(*[c.alias(k) for k, c in quoted.items()])


def in_training_part(id_col: Column) -> Column:
    """Whether a document may be learned from: four fifths of all ids, by checksum."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 != 0


def _marked(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """``rows`` as ``r``, and whether the ``key`` of each may be in ``wanted``.

    The keys of ``wanted`` set bits in a table of at most 2**18 rows, whatever
    their number; that bound is what makes the broadcast safe.
    """
    def word(column: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 46)

    def bit(name: str) -> Column:
        return F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({name}), 40) & 63 as int))")

    bits = wanted.groupBy(word(F.col(f"`{key}`")).alias("word")).agg(F.bit_or(bit(f"`{key}`")).alias("bits"))
    own = F.col(f"r.`{key}`")
    marked = rows.alias("r").join(F.broadcast(bits.alias("w")), word(own) == F.col("w.word"), "left")
    hit = own.isNotNull() & (F.col("w.bits").bitwiseAND(bit(f"r.`{key}`")) != 0)
    return marked, F.coalesce(hit, F.lit(False))


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may be in ``wanted``: none that is gets lost, few others stay.

    Used before a join, so that most rows without a partner are never shuffled.
    """
    marked, hit = _marked(rows, wanted, key)
    return marked.where(hit).select("r.*")


def surely_not_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All rows that ``likely_among`` leaves out, those with a null ``key`` among them."""
    marked, hit = _marked(rows, wanted, key)
    return marked.where(~hit).select("r.*")


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``dropped``, like an anti join that shuffles next to no rows.

    Only keys are compared in full. Of the rows, those are shuffled that look
    dropped and also look like one of the keys that wrongly do.
    ``dropped`` is read several times, so it should be stored.
    """
    suspects = likely_among(rows, dropped, key)
    spared = materialize(suspects.select(key).distinct().join(dropped, key, "left_anti"), "spared-keys")
    back = likely_among(suspects, spared, key).join(spared, key, "left_semi")
    return surely_not_among(rows, dropped, key).unionByName(back)
