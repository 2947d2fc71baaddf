"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from reelhouse.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, k=10):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total, df = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in TERM.findall((text or "").translate(LOWER))}
        scores = []
        for (doc, c), size in zip(counts, sizes, strict=True):
            if size:
                m = 10 + 90 * size * n // total
                scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items()), doc))
        out += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


def made_up_texts():
    rnd = random.Random(3)
    common, rare = [f"c{i}" for i in range(60)], [f"É{i}-x" for i in range(900)]
    docs = [(i, " ".join(rnd.choices(common, k=rnd.randint(1, 60)) + rnd.choices(rare, k=rnd.randint(0, 30)))) for i in range(3000)]
    docs += [(3000 + i, docs[7][1]) for i in range(30)]  # ties
    items = [(i, " ".join(rnd.choices(common, k=rnd.randint(0, 12)) + rnd.choices(rare, k=rnd.randint(0, 25)))) for i in range(40)]
    return docs + [(5000, None), (5001, ""), (5002, "?!")], items + [(50, docs[7][1].upper()), (51, None), (52, "no such terms")]


@pytest.mark.parametrize("block_terms", [ranking.BLOCK_TERMS, 200])
def test_ranking_matches_scores_of_all_pairs(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block_terms)
    docs, items = made_up_texts()
    found = ranking.best_documents(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n int, score int").repartition(5),
        spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, doc_id int"))
    assert sorted(tuple(r) for r in found.collect()) == plain_ranking(docs, items)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b"), (1, "x"), (1, "b")], "item_id long, text string")
    got = [tuple(r)[:3] for r in ranking.best_documents(docs, items).collect()]
    assert sorted(got) == [(1, 1, 2), (1, 2, 1), (1, 3, 1)]
    for d, i in ((docs.where("false"), items), (docs, items.where("false"))):
        assert ranking.best_documents(d, i).collect() == []
