"""Benchmark decontamination with spaced seeds.

A mask is laid over every place of a text and hashes only some of the words
below it, so two passages still meet when words at the other places were
exchanged. Test items and training documents are hashed with the same masks and
joined on the hash. Every hit proves some word pairs equal; hits of one document
and item at the same shift are put together. Their longest stretch in which enough
of the words are proven equal counts as the overlap, so a copied part is found
whatever lies between it and other parts. An item shorter than a mask is hashed
whole and has to be copied whole.

The items' hashes also set bits in a filter of fixed size, whatever the number
of items. It is sent to all tasks, so that documents emit only hashes that may
have a partner. The join decides, never the filter alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as W
from reelhouse.llm.tables import text_rows
from reelhouse.session import materialize

# 1: the word counts, 0: it may differ.
MASKS = ("11101101011", "11011100111", "10111011101")
# For items shorter than those: every word counts.
WHOLE = tuple("1" * n for n in range(1, min(map(len, MASKS))))
FILTER_BITS = 24
# An item of fewer words, such as "Yes." or "Paris", proves nothing: countless clean documents hold it.
MIN_ITEM_WORDS = 4


def _places(mask: str) -> list[int]:
    return [i for i, c in enumerate(mask) if c == "1"]


def seeds(hashes: np.ndarray, mask: str, number: int) -> np.ndarray:
    """The hash of the words below ``mask`` at every place where it fits."""
    n = max(0, len(hashes) - len(mask) + 1)
    total = np.full(n, number + 1, np.uint64)
    for key, at in zip(W.place_keys(len(mask)), _places(mask), strict=False):
        total += hashes[at:at + n] * key
    return W.mix(total)


def _emit(filter_words: np.ndarray | None, masks: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, block in W.blocks(batch["text"]):
                starts, ends, first = block.pieces(W.NOT_WORDLIKE)
                hashes, owner = block.hashes(starts, ends), W.owners(first)
                for number in masks:
                    mask = (MASKS + WHOLE)[number]
                    seed = seeds(hashes, mask, number)
                    ok = W.inside(first, len(mask))
                    if filter_words is None:
                        if number >= len(MASKS):
                            ok &= np.diff(first)[owner[:len(ok)]] == len(mask)
                    else:
                        slot = seed >> np.uint64(64 - FILTER_BITS)
                        word = filter_words[(slot >> np.uint64(6)).astype(np.int64)]
                        ok &= (word >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
                    at = np.flatnonzero(ok)
                    yield pa.RecordBatch.from_pydict({
                        "id": batch["doc_id"].slice(lo, hi - lo).take(pa.array(owner[at])),
                        "place": (at - first[owner[at]]).astype(np.int64),
                        "mask": np.full(len(at), number, np.int32), "seed": seed[at].view(np.int64)})
    return run


def _seed_rows(rows: DataFrame, filter_words: np.ndarray | None, masks: list[int]) -> DataFrame:
    kind = dict(rows.dtypes)["doc_id"]
    return rows.withColumn("text", F.lower("text")).mapInArrow(
        _emit(filter_words, masks), f"id {kind}, place long, mask int, seed long")


def _filter(seeds_: DataFrame) -> np.ndarray:
    """One bit per possible seed prefix; at most 2**18 rows reach the driver."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bits = seeds_.groupBy(F.shiftrightunsigned(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    found = bits.toPandas()
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def longest_stretch(places: np.ndarray, min_share: float) -> tuple[int, int]:
    """First and last index of the most sorted ``places`` that are ``min_share`` of all they span."""
    rank = np.arange(len(places))
    # A stretch from i to j is dense enough if ahead[i] <= ahead[j] + 1 - min_share.
    ahead = rank - min_share * places
    begin = np.searchsorted(-np.minimum.accumulate(ahead), -(ahead + 1 - min_share + 1e-9))
    last = len(places) - 1 - int(np.argmax((rank - begin)[::-1]))
    return int(begin[last]), last


def _stretches(min_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.zeros(batch.num_rows, np.int32)
            start, end = np.zeros((2, batch.num_rows), np.int64)
            for i, proven in enumerate(batch["proven"]):
                places = np.sort(proven.values.to_numpy(zero_copy_only=False))
                a, b = longest_stretch(places, min_share)
                size[i], start[i], end[i] = b - a + 1, places[a], places[b] + 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "item_id": batch["item_id"], "whole": batch["whole"],
                "n_equal": size, "start": start, "end": end})
    return run


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", min_equal: int = 10,
                 min_share: float = 0.6, min_item_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    ``n_equal`` words are proven equal between word ``start`` (from 0) and word
    ``end`` (exclusive) of the document; they make up at least ``min_share`` of
    it. Words are runs of letters and digits, without regard to case.
    An item shorter than a mask must be there whole, even if it has fewer words
    than ``min_equal``. Items of fewer than ``min_item_words`` words are not looked for;
    ``too_short_items`` lists them. Null texts share nothing. Repeated rows count once; empty
    tables give an empty result.
    """
    every = [i for i, mask in enumerate(MASKS + WHOLE) if len(mask) >= min_item_words]
    tests = materialize(_seed_rows(text_rows(items, item_id_col, item_text_col), None, every), "benchmark-seeds").distinct()
    used = sorted(r["mask"] for r in tests.select("mask").distinct().collect())
    hits = _seed_rows(text_rows(docs, id_col, text_col), _filter(tests), used)
    tests = tests.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "seed")
    at = hits.join(tests, "seed").groupBy(F.col("id").alias("doc_id"), "item_id",
                                          (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set(F.struct("place", "mask")).alias("hits"), (F.max("mask") >= len(MASKS)).alias("whole"))
    places = F.array(*[F.array(*[F.lit(i) for i in _places(m)]) for m in MASKS + WHOLE])
    proven = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.transform(places[h["mask"]], lambda i: h["place"] + i))))
    kinds = dict(at.dtypes)
    likely = at.select("doc_id", "item_id", "whole", proven.alias("proven")).where(
        F.col("whole") | (F.size("proven") >= min_equal))
    spans = likely.mapInArrow(_stretches(min_share), f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, "
                              "whole boolean, n_equal int, start long, end long")
    enough = F.col("whole") | (F.col("n_equal") >= min_equal)
    best = F.max(F.struct("n_equal", "start", "end")).alias("best")
    return spans.where(enough).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def too_short_items(items: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text",
                    min_item_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """``item_id`` and ``n_words`` of the items that are too short to be looked for."""
    words = F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0))
    counted = text_rows(items, item_id_col, item_text_col).select(
        F.col("doc_id").alias("item_id"), F.coalesce(F.size(words), F.lit(0)).alias("n_words"))
    return counted.where(F.col("n_words") < min_item_words)
