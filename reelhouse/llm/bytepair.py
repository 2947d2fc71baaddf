"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The rank file lists a vocabulary's byte strings with their ranks. Each byte is
mapped to a visible character, every byte string becomes a piece whose score is
its negative rank, and normalisation is off. The best-scored merge is then the
one of lowest rank, so the model merges exactly as the rank file asks, and the
number of a piece is its token id. Pre-tokens are encoded one by one; decoding
looks every id up in the same list of byte strings.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from reelhouse.llm.chunks import ChunkEncoder, text_slices
from reelhouse.llm.tables import text_rows

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NORMAL, _UNKNOWN = 1, 2
_BPE = 2


def rank_file(folder: str | None = None) -> bytes:
    """The content of the rank file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes()


def byte_strings(ranks: bytes) -> list[bytes]:
    """The vocabulary's byte strings by rank."""
    by_rank = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return [by_rank[i] for i in range(len(by_rank))]


def visible_bytes() -> str:
    """One visible character for each byte: itself if printable Latin-1, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(rest)) for b in range(256))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """A serialised BPE model whose piece numbers are the ranks of ``tokens``."""
    to_visible = visible_bytes()
    pieces = [(t.decode("latin-1").translate(to_visible).encode(), -float(rank), _NORMAL)
              for rank, t in enumerate(tokens)]
    pieces.append((b"<unk>", 0.0, _UNKNOWN))
    body = b"".join(_field(1, _field(1, text) + _field(2, score) + _field(3, kind)) for text, score, kind in pieces)
    trainer = _field(3, _BPE) + _field(40, len(tokens))
    plain = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return body + _field(2, trainer) + _field(3, plain)


class Codec:
    """Encodes texts to ids (little-endian unsigned 32-bit) and decodes them."""

    def __init__(self, ranks: bytes):
        self._tokens = byte_strings(ranks)
        self._visible = visible_bytes()
        self._split = regex.compile(PATTERN)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self._tokens))
        self.encode = ChunkEncoder(self._encode_many)

    def _encode_many(self, chunks: Sequence[str]) -> list[bytes]:
        pieces = [self._split.findall(c) for c in chunks]
        mapped = [p.encode().decode("latin-1").translate(self._visible) for each in pieces for p in each]
        ids = iter(self._model.encode(mapped, num_threads=1))
        return [np.array([i for _ in each for i in next(ids)], "<u4").tobytes() for each in pieces]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def codec(ranks: bytes) -> Codec:
    """The codec of a rank file, kept by each worker between its tasks."""
    return Codec(ranks)


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row; none for null and empty texts.

    Special tokens are never made: their names in a text are ordinary text.
    """
    rows = text_rows(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(ranks).encode
        for part in text_slices(batches):
            ids = [np.frombuffer(i, "<i4") for i in encoder.all(part["text"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))})

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>")


def round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the bytes decoded from them."""
    rows = text_rows(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for part in text_slices(batches):
            out = []
            for ids in own.encode.all(part["text"].to_pylist()):
                out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            n, a, b = zip(*out, strict=True)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part["doc_id"], "n_tokens": list(n), "ids_sha256": list(a), "decoded_sha256": list(b)})

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, "
                                "decoded_sha256 string")
