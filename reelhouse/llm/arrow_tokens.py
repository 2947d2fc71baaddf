"""Token ids of a text collection as Arrow files of equal-length sequences.

Documents are put in order of their ids, encoded, ended with an end id and laid
end to end. The stream is cut into sequences of ``LENGTH`` ids. A file holds
record batches with these columns, uncompressed, so that a reader can map it and
use any sequence without copying:

* ``ids``: fixed-size list of unsigned 16-bit ids (32-bit for large vocabularies);
* ``mask``: fixed-size list of booleans, false for padding;
* ``ends``: the documents that end in the sequence, each with the place after its last token.

Every file starts with a document and is padded at its end. Tasks write under
names of their own, and only files that a finished task reports are listed, so
a repeated task leaves no trace in the result.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.chunks import chunk_edges
from reelhouse.llm.tables import file_store, text_rows
from reelhouse.llm.words import blocks
from reelhouse.session import materialize, work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
LENGTH = 2048
BATCH_SEQUENCES = 128
FILE_TOKENS = 1 << 25
# Texts are encoded in blocks of about so many bytes; the longer a block, the more of its chunks recur.
BLOCK_BYTES = 1 << 24
# So many chunks are encoded as one text, which takes less time than one by one.
LINES = 200
# Chunks that keep their ids as a line: no line break inside, no white space at the end, one space at most in front.
LINE = r"^ ?[^\pZ\s\v\x{85}]([^\n]*[^\pZ\s\v\x{85}])?$"


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's description in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


class _Encoder:
    """Encodes a column of texts; each distinct chunk of a block of texts is encoded once."""

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._line_break = self._ids_of(["\n"])[0]

    def _ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _as_bytes(self, ids: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """The ids before each of ``ends``, from the end before it on, as bytes."""
        edges = np.concatenate([[0], ends]).astype(np.int64) * self.kind.itemsize
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ends), [None, pa.py_buffer(edges), pa.py_buffer(ids)])

    def _chunk_ids(self, chunks: pa.LargeStringArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Ids as bytes, and where those of each chunk are among them.

        Most chunks are encoded as the lines of longer texts, then parted at the line breaks; the others go alone.
        """
        fits = pc.match_substring_regex(chunks, LINE)
        lines, others = chunks.filter(fits), chunks.filter(pc.invert(fits))
        groups = pa.ListArray.from_arrays(pa.array([*range(0, len(lines), LINES), len(lines)], pa.int32()), lines)
        texts = pc.binary_join(groups, pa.scalar("\n", pa.large_string())).to_pylist() if len(lines) else []
        none = np.empty(0, self.kind)
        ids = np.concatenate([none, *(part for ids in self._ids_of(texts) for part in (ids, self._line_break))])
        breaks = np.flatnonzero(ids == self._line_break)
        alone = self._ids_of(others.to_pylist())
        found = pa.concat_arrays([self._as_bytes(np.delete(ids, breaks), breaks - np.arange(len(breaks))),
                                  self._as_bytes(np.concatenate([none, *alone]), np.cumsum([len(x) for x in alone]))])
        place = np.empty(len(chunks), np.int64)
        place[np.argsort(~fits.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(chunks))
        return found, place

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for null and empty ones."""
        for _, _, block in blocks(texts, size=BLOCK_BYTES):
            edges = chunk_edges(block)
            chunks = pa.LargeStringArray.from_buffers(
                len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(block.data)).dictionary_encode()
            found, place = self._chunk_ids(chunks.dictionary)
            stream = found.take(pa.array(place[chunks.indices.to_numpy()]))
            ids = np.frombuffer(stream.buffers()[2] or b"", self.kind)
            starts = np.frombuffer(stream.buffers()[1], np.int64, len(stream) + 1) // self.kind.itemsize
            yield from (ids[a:b] for a, b in pairwise(starts[np.searchsorted(edges, block.edges)].tolist()))


@lru_cache(maxsize=1)
def _encoder(description: str) -> _Encoder:
    """The encoder, kept by each worker between its tasks."""
    return _Encoder(description)


class _Writer:
    """One file of sequences; full record batches are written as they fill up."""

    def __init__(self, folder: str, kind: np.dtype, id_type: pa.DataType, length: int):
        store, path = file_store(folder)
        store.create_dir(path, recursive=True)
        self.name, self.tokens, self._length, self._kind = f"{uuid.uuid4().hex}.arrow", 0, length, kind
        self._schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length),
            "ends": pa.list_(pa.struct({"doc_id": id_type, "place": pa.int32()}))})
        self._out = store.open_output_stream(f"{path}/{self.name}")
        self._file = pa.ipc.new_file(self._out, self._schema)
        self._parts, self._held, self._marks = [], 0, []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self._parts.append(ids)
        self._held += len(ids)
        self.tokens += len(ids)
        self._marks.append((self._held - 1, doc_id))
        if self._held >= BATCH_SEQUENCES * self._length:
            self._flush(self._held // self._length)

    def _flush(self, sequences: int) -> None:
        size, data = sequences * self._length, np.concatenate(self._parts)
        ids, mask = np.zeros(size, self._kind), np.zeros(size, bool)
        now = min(size, len(data))
        ids[:now], mask[:now] = data[:now], True
        done = [m for m in self._marks if m[0] < size]
        at = np.array([m[0] for m in done], np.int64)
        edges = np.searchsorted(at, np.arange(sequences + 1) * self._length)
        kind = self._schema.field("ends").type.value_type
        documents = pa.StructArray.from_arrays(
            [pa.array([m[1] for m in done], kind[0].type), pa.array(at % self._length + 1, pa.int32())], fields=list(kind))
        ends = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), documents)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (ids, mask)]
        self._file.write_batch(pa.RecordBatch.from_arrays([*columns, ends], schema=self._schema))
        self._parts, self._held = [data[now:]], len(data) - now
        self._marks = [(m[0] - size, m[1]) for m in self._marks[len(done):]]

    def close(self) -> None:
        if self._held:
            self._flush(-(-self._held // self._length))
        self._file.close()
        self._out.close()


def write_sequences(docs: DataFrame, description: str, end_id: int = 2, id_col: str = "doc_id",
                    text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Write the files and list them: ``path``, ``part``, ``number`` (their order) and ``n_tokens``.

    Null and empty texts consist of the end id alone. An empty table gives no files.
    """
    folder = work_dir(docs.sparkSession, "token-sequences")
    rows = text_rows(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(description)
        kind = encoder.kind
        end, part, number, writer = np.array([end_id], kind), TaskContext.get().partitionId(), 0, None

        def closed() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{writer.name}"], "part": pa.array([part], pa.int32()),
                                               "number": pa.array([number], pa.int32()), "n_tokens": [writer.tokens]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(batch["text"]), strict=True):
                writer = writer or _Writer(folder, kind, batch.schema.field("doc_id").type, length)
                writer.add(doc_id, np.concatenate([ids, end]))
                if writer.tokens >= FILE_TOKENS:
                    yield closed()
                    writer, number = None, number + 1
        if writer:
            yield closed()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(run, "path string, part int, number int, n_tokens long"), "token-files")


def read_sequences(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` in the whole stream, ``n_tokens`` and ``ids_crc32``."""
    # One row per file, never per document.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "base")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist(), strict=True):
                store, name = file_store(path)
                with store.open_input_file(name) as source:
                    reader = pa.ipc.open_file(source)
                    start, size, crc = base, 0, 0
                    for i in range(reader.num_record_batches):
                        part = reader.get_batch(i)
                        ids, mask = (part[c].flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
                        ended = part["ends"].flatten()
                        cuts = pc.list_parent_indices(part["ends"]).to_numpy() * part["ids"].type.list_size
                        cuts = cuts + pc.struct_field(ended, "place").to_numpy()
                        out, lo = [], 0
                        for hi in cuts.tolist():
                            crc, size = zlib.crc32(ids[lo:hi].astype("<u4"), crc), size + hi - lo
                            out.append((start, size, crc))
                            start, size, crc, lo = start + size, 0, 0, hi
                        rest = ids[lo:][mask[lo:]]
                        crc, size = zlib.crc32(rest.astype("<u4"), crc), size + len(rest)
                        if out:
                            a, n, c = zip(*out, strict=True)
                            yield pa.RecordBatch.from_pydict({"doc_id": pc.struct_field(ended, "doc_id"), "start": list(a),
                                                              "n_tokens": list(n), "ids_crc32": list(c)})

    spread = placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
