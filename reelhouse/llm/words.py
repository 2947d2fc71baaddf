"""Words of whole texts as 64-bit numbers, computed for many texts at a time.

A batch of texts is handled in blocks of a few megabytes. Within a block the
UTF-8 bytes are cut at separator bytes and every piece is hashed with vector
operations, so no Python code runs per word. A text is never cut: one longer
than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 22
_U = np.uint64

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NEWLINES = np.zeros(256, bool)
NEWLINES[0x0A] = True
# Everything but ASCII letters, digits and the bytes of non-ASCII characters.
NOT_WORDLIKE = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def place_keys(n: int) -> np.ndarray:
    """One fixed odd 64-bit factor for each of the first ``n`` places of a piece."""
    return mix(np.arange(1, n + 1, dtype=_U) * _U(0x9E3779B97F4A7C15)) | _U(1)


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring values; empty if there are fewer.

    A run is covered by two overlapping runs of half its length or more, so
    the work grows with the logarithm of ``size``.
    """
    if len(values) < size:
        return values[:0]
    if size == 1:
        return values
    half = 1 << ((size - 1).bit_length() - 1)
    part = windows(values, half)
    n = len(values) - size + 1
    return mix(part[:n] * _U(0xD6E8FEB86659FD93) + part[size - half:size - half + n])


class Block:
    """The UTF-8 bytes of some whole texts, one after another."""

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        self.data, self.edges = data, edges

    def __len__(self) -> int:
        return len(self.edges) - 1

    def count(self, hit: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes ``hit`` marks."""
        at = np.flatnonzero(hit)
        return np.diff(np.searchsorted(at, self.edges))

    def pieces(self, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each piece between separators, and each text's first piece.

        The third array has one element more than there are texts.
        """
        solid = ~separators[self.data]
        inner = self.edges[(self.edges > 0) & (self.edges < len(solid))]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.edges)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each piece, equal for equal bytes."""
        out = np.empty(len(starts), _U)
        lo = 0
        while lo < len(starts):
            hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + BLOCK_BYTES)))
            width = ends[lo:hi] - starts[lo:hi]
            offset = np.cumsum(width) - width
            place = np.arange(int(width.sum())) - np.repeat(offset, width)
            byte = self.data[place + np.repeat(starts[lo:hi], width)]
            out[lo:hi] = np.add.reduceat((byte.astype(_U) + _U(1)) * place_keys(int(width.max()))[place], offset)
            lo = hi
        return mix(out)


def blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = False,
           size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """First row, end row and bytes of each block of ``texts``; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    edges = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(edges, edges[lo] + size, "right")) - 1)
        part = data[edges[lo]:edges[hi]]
        yield lo, hi, Block(_LOWER[part] if lower else part, edges[lo:hi + 1] - edges[lo])
        lo = hi


def owners(first: np.ndarray) -> np.ndarray:
    """The text of each piece, from the texts' first pieces."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def inside(first: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` pieces over all texts, whether it lies in one text."""
    owner = owners(first)
    n = max(0, len(owner) - size + 1)
    return owner[:n] == owner[size - 1:size - 1 + n]
