"""Removal of long passages that an earlier document already has.

Every run of ``WINDOW`` words is an edge of a de Bruijn graph. Whole windows are
never shuffled one by one. Each window is filed under the smallest of its short
word runs (its node), and neighbouring windows with the same node form a
segment, which ends where the node changes. Equal windows have equal nodes, so
they meet at the same node.

1. Segments are joined by node and content. A segment that occurs whole in a
   smaller document repeats as a whole.
2. Where several different segments meet at a node, one copy of each is opened
   into its windows, which are joined in turn.
3. The places found in both steps go back to their documents by ``doc_id`` and
   place, where every covered word is removed.

A passage with thousands of copies costs each copy a few short rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as W
from reelhouse.llm.tables import text_rows
from reelhouse.session import materialize

WINDOW = 50
NODE = 10
_U = np.uint64


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    if size == 1 or len(values) < size:
        return values if size == 1 else values[:0]
    half = 1 << ((size - 1).bit_length() - 1)
    part, n = _smallest(values, half), len(values) - size + 1
    return np.minimum(part[:n], part[size - half:size - half + n])


def _windows(block: W.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text the first word; per window its hash, its node and whether it lies in one text."""
    starts, ends, first = block.pieces()
    hashes = block.hashes(starts, ends)
    nodes = _smallest(W.windows(hashes, NODE), WINDOW - NODE + 1)
    return first, W.windows(hashes, WINDOW), nodes, W.inside(first, WINDOW)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, block in W.blocks(batch["text"]):
            first, window, node, ok = _windows(block)
            at = np.flatnonzero(ok)
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (node[at[1:]] != node[at[:-1]]) | (np.diff(at) > 1)
            begin = np.flatnonzero(new)
            length = np.diff(np.append(begin, len(at)))
            place = (np.arange(len(at)) - np.repeat(begin, length)).astype(_U)
            content = W.mix(np.add.reduceat(W.mix(window[at] + place), begin))
            owner = W.owners(first)[at[begin]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(lo, hi - lo).take(pa.array(owner)),
                "node": node[at[begin]].view(np.int64), "content": content.view(np.int64),
                "start": (at[begin] - first[owner]).astype(np.int32), "length": length.astype(np.int32)})


def _covered(spans: pa.Array, first: np.ndarray, more: int = 0) -> np.ndarray:
    """Which places of a block the spans of its texts cover, each span longer by ``more``."""
    owner, flat = pc.list_parent_indices(spans).to_numpy(), pc.list_flatten(spans)
    start = first[owner] + pc.struct_field(flat, "start").to_numpy(zero_copy_only=False)
    end = start + pc.struct_field(flat, "length").to_numpy(zero_copy_only=False) + more
    size = int(first[-1]) + 1
    return np.cumsum(np.bincount(start, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, block in W.blocks(batch["text"]):
            first, window, node, ok = _windows(block)
            at = np.flatnonzero(_covered(batch["spans"].slice(lo, hi - lo), first)[:len(ok)] & ok)
            owner = W.owners(first)[at]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(lo, hi - lo).take(pa.array(owner)), "node": node[at].view(np.int64),
                "window": window[at].view(np.int64), "start": (at - first[owner]).astype(np.int32)})


def kept_texts(block: W.Block, spans: pa.Array, more: int = WINDOW - 1) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words, removed words and remaining text (words joined by one space) of each text.

    Each span is removed with the ``more`` words behind it.
    """
    starts, ends, first = block.pieces()
    gone = _covered(spans, first, more)
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
    keep = ~gone
    start, width = starts[keep], (ends - starts)[keep] + 1
    offset = np.concatenate([[0], np.cumsum(width)])
    text = np.full(offset[-1], 0x20, np.uint8)
    word, target = block.data[~W.SPACES[block.data]], np.ones(offset[-1], bool)
    target[offset[1:] - 1] = False
    text[target] = word[np.repeat(keep, ends - starts)]
    edges = offset[np.searchsorted(start, block.edges)]
    raw = text.tobytes()
    return np.diff(first), removed, [raw[a:max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:], strict=True)]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of windows that also start in a document with a smaller id.

    A span has the first window's ``start`` (a word, from 0) and the number of
    windows (``length``); it covers ``length + WINDOW - 1`` words.
    """
    rows = text_rows(docs, id_col, text_col)
    kind = dict(rows.dtypes)["doc_id"]
    segments = materialize(rows.mapInArrow(
        _segments, f"doc_id {kind}, node long, content long, start int, length int"), "path-segments")
    paths = segments.groupBy("node", "content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    nodes = paths.groupBy("node").agg(F.min("low").alias("node_low"), F.max("high").alias("node_high"),
                                      F.count(F.lit(1)).alias("branches")).where("node_low <> node_high")
    paths = paths.join(nodes, "node").select("node", "content", "low", "branches")
    met = materialize(segments.join(paths, ["node", "content"]), "repeated-segments")
    whole = met.where("doc_id > low").select("doc_id", "start", "length")

    branching = met.where("doc_id = low and branches > 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("spans"))
    windows = materialize(rows.join(branching, "doc_id").mapInArrow(
        _opened, f"doc_id {kind}, node long, window long, start int"), "opened-windows")
    first = windows.groupBy("node", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    late = windows.join(first.where("low <> high"), ["node", "window"]).where("doc_id > low")
    single = late.select("doc_id", "start", F.lit(1).alias("length"))
    return whole.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``kept`` text of every row, as bytes.

    Null and empty texts have no words. Texts shorter than a window keep all.
    Rows that repeat a ``doc_id`` must repeat its text; they count as one
    document and each come back. An empty table gives an empty one.
    """
    rows = text_rows(docs, id_col, text_col)
    joined = rows.join(repeated_spans(docs, id_col, text_col), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, block in W.blocks(batch["text"]):
                n, removed, kept = kept_texts(block, batch["spans"].slice(lo, hi - lo))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(lo, hi - lo), "n_words": n, "n_removed": removed, "kept": kept})

    return joined.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_removed long, kept binary")
