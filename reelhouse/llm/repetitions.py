"""Stretches of words that repeat themselves periodically, such as looping output.

A run is a maximal stretch in which words a period apart are equal. Every run
holds a Lyndon word as long as its period that is the longest one at its place,
either in the order of the words or in the reverse order. So the runs follow
from the longest Lyndon word at every place under both orders:

1. Words outside all runs are set aside: a run long enough to be reported
   repeats some 16 words in a row, so hashes of 16 words show where runs can be.
2. ``lyndon_lengths`` finds the longest Lyndon words by the first phase of Baier's
   suffix sorting, which groups suffixes by just these words.
3. Each such word is compared with what follows and what precedes it, by hashes of
   1, 2, 4, ... words, and extended as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words as W
from reelhouse.llm.passages import kept_texts
from reelhouse.llm.tables import text_rows

MIN_WORDS = 24
MIN_PERIODS = 3
# A run of MIN_WORDS and MIN_PERIODS or more has two equal stretches of this length, a period apart.
REPEATED = MIN_WORDS - MIN_WORDS // MIN_PERIODS
_U = np.uint64


def lyndon_lengths(values: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place; 0 where the value is 0.

    A 0 ends a text: no Lyndon word reaches over it. The last value must be 0.

    Suffixes are grouped by their first value. From the highest group to the
    lowest, the members of a group leave the list of open places; the open place
    before them takes over what they covered. Places that took over equally much
    from one group and were in one group before form a new group right above it.
    """
    n = len(values)
    by_value = np.argsort(values, kind="stable")
    inner = values[by_value]
    first = np.flatnonzero(np.concatenate([[True], inner[1:] != inner[:-1]]))
    group_size = np.zeros(n, np.int64)
    group_size[first] = np.diff(np.append(first, n))
    start_of = np.empty(n, np.int64)
    start_of[by_value] = np.repeat(first, group_size[first])
    at = np.empty(n, np.int64)
    at[by_value] = np.arange(n)
    ends = int(np.count_nonzero(values == 0))
    order, size, group, place = by_value.tolist(), group_size.tolist(), start_of.tolist(), at.tolist()
    # The first place follows the last one, which ends a text and so is never grouped anew.
    before, after = [n - 1, *range(n - 1)], [*range(1, n), 0]
    length = [0] * n

    def raise_above(places: list[int]) -> None:
        """Take ``places`` out of their groups, into new ones above what is left of each."""
        groups = {group[p] for p in places}
        if len(groups) == 1 and size[min(groups)] == len(places):
            return  # the whole group rises, so nothing changes
        for p in places:
            g = group[p]
            size[g] -= 1
            slot, old = g + size[g], place[p]
            other = order[slot]
            order[old], place[other], order[slot], place[p] = other, old, p, slot
        new = [group[p] + size[group[p]] for p in places]
        for p, g in zip(places, new, strict=True):
            group[p] = g
            size[g] += 1

    top = n
    while top > ends:
        m = order[top - 1]
        g = group[m]
        if g == top - 1:  # a group of one, as most are: the same steps without lists
            top, q, p = g, after[m], before[m]
            length[m], after[p], before[q] = q - m, q, p
            g = group[p]
            if g >= ends and size[g] > 1:
                size[g] -= 1
                slot, old = g + size[g], place[p]
                other = order[slot]
                order[old], place[other], order[slot], place[p] = other, old, p, slot
                group[p], size[slot] = slot, 1
            continue
        members, top = order[g:top], g
        taken: dict[int, list[int]] = {}
        for m in members:
            q, p = after[m], before[m]
            length[m] = q - m
            if group[p] == g:
                continue
            count = 1
            while group[q] == g:
                q, count = after[q], count + 1
            after[p], before[q] = q, p
            if group[p] >= ends and size[group[p]] > 1:
                taken.setdefault(count, []).append(p)
        for count in sorted(taken, reverse=True):
            raise_above(taken[count])
    return np.array(length, np.int64)


def _lyndon_in_parts(values: np.ndarray, part: int = 4096) -> np.ndarray:
    """``lyndon_lengths`` of a few texts at a time, which fit the processor's cache."""
    ends = np.flatnonzero(values == 0) + 1
    cuts = np.append(ends[:-1][np.diff(ends[:-1] // part, prepend=0) > 0], ends[-1])
    return np.concatenate([lyndon_lengths(p) for p in np.split(values, cuts[:-1])])


class _Equal:
    """How far two places of an array agree, by hashes of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray, longest: int):
        self._levels = [values]
        while 1 << len(self._levels) <= longest:
            half, last = 1 << (len(self._levels) - 1), self._levels[-1]
            self._levels.append(W.mix(last[:-half] * _U(0xD6E8FEB86659FD93) + last[half:]))

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal values from ``a`` and from ``b`` (> a) on."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self._levels) - 1, -1, -1):
            level = self._levels[k]
            x, y, last = a + total, b + total, len(level) - 1
            same = level[np.minimum(x, last)] == level[np.minimum(y, last)]
            total += ((y <= last) & same).astype(np.int64) << k
        return total

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal values just before ``a`` and just before ``b`` (> a)."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self._levels) - 1, -1, -1):
            level = self._levels[k]
            x, y = a - total - (1 << k), b - total - (1 << k)
            total += ((x >= 0) & (level[np.maximum(x, 0)] == level[np.maximum(y, 0)])).astype(np.int64) << k
        return total


def _suspects(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The words below any ``REPEATED`` words in a row that their text has twice."""
    of = W.owners(first)
    inside = np.flatnonzero(W.inside(first, REPEATED))
    key = W.mix(W.windows(hashes, REPEATED)[inside] + of[inside].astype(_U))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at, size = inside[twice], len(hashes) + 1
    return np.flatnonzero(np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + REPEATED, minlength=size))[:-1] > 0)


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run of the texts whose words begin at ``first``.

    A run has ``MIN_WORDS`` words or more and lasts ``MIN_PERIODS`` periods or
    longer. Runs come in the order of text, start and period.
    """
    at = _suspects(hashes, first)
    if not len(at):
        return (at,) * 4
    of = W.owners(first)
    # Each stretch is closed by an end mark of its own, so that nothing compares equal across it.
    closes = np.append((np.diff(at) > 1) | (of[at[1:]] != of[at[:-1]]), True)
    slot = np.arange(len(at)) + np.cumsum(closes) - closes
    total = len(at) + int(closes.sum())
    rank, word = np.zeros(total, np.int64), np.full(total, -1)
    rank[slot], word[slot] = np.unique(hashes[at], return_inverse=True)[1] + 1, at
    marks = np.flatnonzero(rank == 0)
    content = W.mix(rank.astype(_U))
    content[marks] = W.mix(np.arange(len(marks), dtype=_U) + _U(1 << 62))
    equal = _Equal(content, int(np.diff(np.append(-1, marks)).max()))

    found = []
    for ranks in (rank, np.where(rank > 0, rank.max() + 1 - rank, 0)):
        period = _lyndon_in_parts(ranks)
        a = np.flatnonzero((period > 0) & (np.arange(total) + period < total))
        a = a[content[a] == content[a + period[a]]]
        p = period[a]
        left = equal.behind(a, a + p)
        length = left + p + equal.ahead(a, a + p)
        long = (length >= MIN_WORDS) & (length >= MIN_PERIODS * p)
        found.append(np.stack([word[a - left], length, p], axis=1)[long])
    start, length, period = np.unique(np.concatenate(found), axis=0).T
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return of[start], start - first[of[start]], length, period


def find_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` and the ``collapsed`` text of every row.

    A run has the number of its first word (from 0), its length and its smallest
    period, in words. The collapsed text (bytes) keeps the first period of each run
    and drops the rest; its words are joined by one space. Null and empty texts have
    no words and no runs. Repeated rows come back once each; an empty table gives an
    empty one. A text is examined whole, in one task.
    """
    rows = text_rows(docs, id_col, text_col)
    span = pa.struct({"start": pa.int64(), "length": pa.int64()})
    run_type = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, block in W.blocks(batch["text"]):
                starts, ends, first = block.pieces()
                text, start, length, period = find_runs(block.hashes(starts, ends), first)
                edges = pa.array(np.searchsorted(text, np.arange(len(block) + 1)), pa.int32())
                gone = pa.StructArray.from_arrays([pa.array(start + period), pa.array(length - period)], fields=list(span))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(run_type))
                n, _, kept = kept_texts(block, pa.ListArray.from_arrays(edges, gone), more=0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(lo, hi - lo), "n_words": n,
                    "runs": pa.ListArray.from_arrays(edges, runs), "collapsed": kept})

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, "
                                "runs array<struct<start:long,length:long,period:long>>, collapsed binary")


def describe(repetitions: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with the most periods, and digests of all runs and of the rest."""
    # The first of several runs with equally many periods is kept: runs are in order.
    most = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    found = repetitions.select("doc_id", "runs", "collapsed", most.alias("most"), listed.alias("listed"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
