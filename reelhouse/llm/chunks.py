"""Cutting texts into chunks that recur, so that each distinct one is encoded only once.

Byte-level vocabularies first cut a text into pre-tokens, and no pre-token
reaches over the start of a run of other characters than white space. So a text
may be cut there, into chunks such as " word.", and the ids of a chunk never
depend on its neighbours. Most chunks recur, and a bounded memory of their ids
saves the merge steps.

``chunk_edges`` cuts many texts at once, by their bytes. It also parts ASCII
letters, digits and other signs, as the pre-tokens of these vocabularies do:
"word," and "word." then share a chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from reelhouse.llm.words import Block

# The characters with the Unicode property White_Space; re's own \\s has four more.
_WS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
REMEMBERED = 500_000

# What a byte is: part of a longer character, white space other than a space, a space, or another ASCII character.
_PART, _BREAK, _SPACE, _LETTER, _DIGIT, _SIGN = range(6)
_KIND = np.array([_PART if b > 127 else _SPACE if b == 32 else _BREAK if 9 <= b <= 13 else _LETTER if chr(b).isalpha()
                  else _DIGIT if chr(b).isdigit() else _SIGN for b in range(256)], np.uint8)
# Bytes that only begin characters other than white space.
_SOLID = (_KIND >= _LETTER) | np.array([b > 0xC2 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])


class ChunkEncoder:
    """Encodes texts by ``encode_many``, which gives each of a list of chunks its ids as bytes."""

    def __init__(self, encode_many: Callable[[Sequence[str]], Sequence[bytes]], remembered: int = REMEMBERED):
        self._encode_many, self._remembered, self._known = encode_many, remembered, {}

    def all(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text; chunks that are new to the memory are encoded together."""
        cut = [_CHUNK.findall(t or "") for t in texts]
        if len(self._known) > self._remembered:
            self._known.clear()
        new = list(set().union(*cut).difference(self._known))
        if new:
            self._known.update(zip(new, self._encode_many(new), strict=True))
        return (b"".join(map(self._known.__getitem__, chunks)) for chunks in cut)

    def __call__(self, text: str | None) -> bytes:
        return next(self.all([text]))


def text_slices(batches: Iterator[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows, so that only few texts are Python strings at a time."""
    for batch in batches:
        for lo in range(0, batch.num_rows, rows):
            yield batch.slice(lo, rows)


def chunk_edges(block: Block) -> np.ndarray:
    """The bytes at which the chunks of a block's texts start, and the end of the last one.

    Where a longer character may be white space, the texts are not cut.
    """
    kind, solid = _KIND[block.data], _SOLID[block.data]
    solid[block.edges[block.edges < len(solid)]] = False  # white space at the end of a text has no word after it
    before, after = kind[:-1], kind[1:]
    ascii_before, blank_after = before >= _LETTER, (after == _BREAK) | (after == _SPACE)
    edge = np.zeros(len(kind) + 1, bool)
    inner = edge[1:-1]
    inner |= ascii_before & blank_after
    # The last white space before a word: a space belongs to the word, any other stands alone.
    inner[:-1] |= blank_after[:-1] & solid[2:]
    inner |= (before == _BREAK) & solid[1:]
    # An apostrophe may belong to the letters after it, as in "'ll".
    inner |= ascii_before & (after >= _LETTER) & (before != after) & (block.data[:-1] != ord("'"))
    edge[block.edges] = True
    return np.flatnonzero(edge)
