"""Periodic runs of words against a search over all periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from reelhouse.llm import repetitions


def plain_runs(words):
    """Every maximal run of at least 24 words and three smallest periods, by trying each period."""
    found = set()
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i + p - start >= max(24, 3 * p):
                found.add((start, i + p - start, p))
            i += i == start
    inside = [r for r in found if any(q < r[2] and s <= r[0] and s + n >= r[0] + r[1] for s, n, q in found)]
    return sorted(found.difference(inside), key=lambda r: (r[0], r[2]))


def looping_texts(seed, count):
    """Made-up texts of few different words, with repeated parts of many lengths."""
    rnd = random.Random(seed)
    out = []
    for _ in range(count):
        words, size = [], rnd.randint(0, 150)
        while len(words) < size:
            words += [f"w{rnd.randint(0, rnd.choice([1, 3, 50]))}" for _ in range(rnd.randint(1, 12))] * rnd.randint(1, 6)
            del words[len(words) - rnd.randint(0, 3):]
        out.append(words)
    return out


def longest_lyndon_word(values, i):
    tail = values[i:values.index(0, i)]
    return max(n for n in range(1, len(tail) + 1) if all(tail[:n] < tail[k:n] for k in range(1, n)))


def test_lyndon_lengths_match_their_definition():
    rnd = random.Random(1)
    for _ in range(400):
        values = []
        for _ in range(rnd.randint(1, 4)):
            values += [rnd.randint(1, rnd.choice([1, 2, 3])) for _ in range(rnd.randint(1, 14))] + [0]
        expected = [longest_lyndon_word(values, i) if v else 0 for i, v in enumerate(values)]
        assert repetitions.lyndon_lengths(np.array(values)).tolist() == expected


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    texts = looping_texts(2, 300)
    docs = spark.createDataFrame([(i, " \n".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = repetitions.find_repetitions(docs)
    got = {r.doc_id: r for r in found.collect()}
    digest = {r.doc_id: r for r in repetitions.describe(found).collect()}
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone).encode()
        assert bytes(got[i].collapsed) == kept and got[i].n_words == len(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
        d = digest[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert (d.runs_sha256, d.collapsed_sha256) == tuple(hashlib.sha256(x).hexdigest() for x in (listed, kept))
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert sum(len(r.runs) for r in got.values()) > 100


def test_equal_texts_side_by_side_are_no_run(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(i, text) for i in range(6)], "doc_id long, text string").coalesce(1)
    assert all(not r.runs for r in repetitions.find_repetitions(docs).collect())
