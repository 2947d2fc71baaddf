"""Quality classifier that compares how well two dictionaries compress a text.

One Zstandard dictionary is built from pieces of texts labelled good, one from
pieces of texts labelled bad. A text that resembles the good ones takes fewer
bytes with the good dictionary. The difference of the two sizes, divided by the
text's own size, and the compressed share itself (repetitive junk shrinks to
almost nothing under either dictionary) go through a logistic curve fitted on
other labelled texts, which makes the score a probability.

A text is compressed in pieces of a few kilobytes, each with a fresh dictionary,
and the sizes are added up. In one go, the later parts of a long text would be
compressed with its own beginning, and the dictionaries would hardly count.

The dictionaries and the curve are learned from at most ``sample_rows`` labelled
texts per class; scoring reads every whole text and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import logistic
from reelhouse.llm.tables import in_training_part, text_rows

LEVEL = 3
PIECE_BYTES = 4096


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _dictionary(pieces: list[str], size: int) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train on."""
    samples = [p.encode() for p in pieces if p]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _pieces(data: bytes) -> list[bytes]:
    """All of ``data`` in equal pieces of at most ``PIECE_BYTES``; one empty piece if there is none."""
    size = -(-len(data) // max(1, -(-len(data) // PIECE_BYTES))) or 1
    return [data[i:i + size] for i in range(0, len(data), size)] or [b""]


def features(good: bytes, bad: bytes) -> Callable[[list[str | None]], np.ndarray]:
    """A function that gives each text its row of three features."""
    by_good, by_bad = _compressor(good), _compressor(bad)

    def rows(texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            data = (text or "").encode()
            pieces = _pieces(data)
            n = len(data) + 16 * len(pieces)
            a, b = (sum(len(c.compress(p)) for p in pieces) for c in (by_good, by_bad))
            out[i] = 1.0, 10 * (b - a) / n, min(1.0, a / n)
        return out

    return rows


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, piece_chars: int = 2000,
                      dictionary_bytes: int = 65536) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Per class, the ``sample_rows`` labelled ids with the smallest hashes are
    used: half of them for the dictionaries (one piece of ``piece_chars`` from a
    hashed place in the text), half for the curve. Only the training part of
    the ids is looked at.
    """
    rank = F.xxhash64("doc_id")
    usable = labels.where(in_training_part(F.col("doc_id"))).select("doc_id", "quality")
    chosen = [usable.where(F.col("quality") == q).orderBy(rank, "doc_id").limit(sample_rows) for q in (0, 1)]
    # At most two times sample_rows short rows.
    sample = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").where(F.col("text").isNotNull())
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    start = 1 + F.pmod(rank, F.greatest(F.lit(1), F.length("text") - piece_chars))
    pieces = sample.where(half == 0).select(
        "quality", F.expr("text").substr(start.cast("int"), F.lit(piece_chars)).alias("piece")).toPandas()
    by_class = [_dictionary(sorted(pieces["piece"][pieces["quality"] == q]), dictionary_bytes) for q in (1, 0)]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = features(*by_class)
        for batch in batches:
            x = of(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"y": batch["quality"].cast(pa.int32()), "a": x[:, 1], "b": x[:, 2]})

    curve = sample.where(half == 1).select("quality", "text").mapInArrow(measured, "y int, a double, b double").toPandas()
    if curve["y"].nunique() < 2:
        return QualityModel(*by_class, (1.0, 0.0, 0.0))
    x = np.column_stack([np.ones(len(curve)), curve["a"], curve["b"]])
    return QualityModel(*by_class, tuple(logistic.fit(x, curve["y"].to_numpy(float))))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every row.

    Null and empty texts compress to nothing and get the lowest compressed
    share. Equal texts get equal scores; an empty table gives an empty one.
    """
    rows = text_rows(docs, id_col, text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, weights = features(model.good, model.bad), np.array(model.weights)
        for batch in batches:
            score = logistic.probability(of(batch["text"].to_pylist()), weights)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "score": score, "predicted": (score >= threshold).astype(np.int32)})

    return rows.mapInArrow(scored, f"doc_id {dict(rows.dtypes)['doc_id']}, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, all columns unchanged."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, weights = features(model.good, model.bad), np.array(model.weights)
        for batch in batches:
            score = logistic.probability(of(batch[text_col].to_pylist()), weights)
            yield batch.filter(pa.array(score >= threshold))

    return docs.mapInArrow(kept, docs.schema)
