"""The best documents for each of many queries, without scoring every pair.

A document's impact vector has one coordinate per term: the term's weight times
its saturated frequency. The score for a query is the sum over the query's terms,
thus the product with a vector of ones. Like the LEMP algorithm, every task puts
its impact vectors in order of length and cuts them into buckets:

* By the Cauchy-Schwarz inequality, no score exceeds the length of the bucket's longest
  vector times that of the query. Buckets that cannot reach the query's tenth best
  score so far are skipped, with all buckets after them.
* Inside a bucket, the query's rarest terms are summed first. The same inequality
  bounds what the other coordinates can add; few documents survive.
* Survivors are scored in whole numbers.

The longest vectors of the collection are searched first. Their scores are the
bar for all other documents, so tasks return few rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import words as W
from reelhouse.llm.tables import text_rows
from reelhouse.session import materialize

# Queries are searched in blocks of about this many different terms, which bounds what tasks are sent.
BLOCK_TERMS = 1 << 18
BUCKET = 512
FOCUS = 8
LONGEST_SHARE = 0.01
# Bounds are computed in floating point; this much room keeps them on the safe side.
ROOM = 1 + 1e-9
RESULT = "item_id {item}, doc_id long, score long"


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, block in W.blocks(batch["text"], lower=True):
            starts, ends, first = block.pieces(W.NOT_WORDLIKE)
            owner = pa.array(W.owners(first))
            yield pa.RecordBatch.from_pydict({"item_id": batch["doc_id"].slice(lo, hi - lo).take(owner),
                                              "term": block.hashes(starts, ends).view(np.int64)})


def _count_terms(vocabulary: np.ndarray):
    """Per text its number of terms, and the places and counts of those in the sorted vocabulary."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, block in W.blocks(batch["text"], lower=True):
                starts, ends, first = block.pieces(W.NOT_WORDLIKE)
                hashes = block.hashes(starts, ends)
                slot = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
                hit = vocabulary[slot] == hashes
                key, count = np.unique(W.owners(first)[hit] * size + slot[hit], return_counts=True)
                edges = pa.array(np.searchsorted(key, np.arange(len(block) + 1) * size), pa.int32())
                terms, counts = (pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (key % size, count))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(lo, hi - lo), "n": np.diff(first),
                                                  "terms": terms, "counts": counts})

    return run


@dataclass
class _Scoring:
    """What a task needs to know: weights by term, queries and the collection's totals."""

    weights: np.ndarray
    item_ids: pa.Array
    queries: list[np.ndarray]  # per item its terms, the rarest first
    documents: int
    length: int

    def impacts(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and impact of each coordinate of a batch, and the squared length of each row."""
        edges = batch["terms"].offsets.to_numpy()
        row = np.repeat(np.arange(batch.num_rows), np.diff(edges))
        term = batch["terms"].flatten().to_numpy().astype(np.int64)
        count = batch["counts"].flatten().to_numpy().astype(np.int64)
        slack = 10 + 90 * batch["n"].to_numpy() * self.documents // self.length
        impact = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * slack[row]))
        return row, term, impact, np.bincount(row, impact.astype(float) ** 2, minlength=batch.num_rows)

    def lengths(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"length": np.sqrt(self.impacts(batch)[3])})


class _Best:
    """The k best documents of each query so far, and the score that a better one must reach."""

    def __init__(self, bars: np.ndarray, k: int):
        self.bars, self._k = np.maximum(bars, 1), k
        self._found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        old = self._found.get(query)
        if old is not None:
            ids, scores = np.concatenate([old[0], ids]), np.concatenate([old[1], scores])
        first = np.lexsort((ids, -scores))[:self._k]
        self._found[query] = ids[first], scores[first]
        if len(first) == self._k:
            self.bars[query] = max(self.bars[query], int(scores[first[-1]]))

    def rows(self, item_ids: pa.Array) -> Iterator[pa.RecordBatch]:
        for query, (ids, scores) in self._found.items():
            yield pa.RecordBatch.from_pydict({"item_id": item_ids.take(pa.array([query] * len(ids))), "doc_id": ids,
                                              "score": scores})


def _search_bucket(scoring: _Scoring, best: _Best, active: np.ndarray, ids: np.ndarray, squares: np.ndarray,
                   row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
    """Score the documents of one bucket for the ``active`` queries; coordinates are sorted by term."""
    n, used = len(ids), np.append(term, -1)
    starts = np.flatnonzero(used[:-1] != np.append(-1, term[:-1]))
    stops, present = np.append(starts[1:], len(term)), term[starts]
    approximate = impact.astype(float)
    for query in active.tolist():
        terms, bar = scoring.queries[query], best.bars[query]
        at = np.minimum(np.searchsorted(present, terms), len(present) - 1)
        at = np.where(present[at] == terms, at, -1)
        focus = [slice(starts[i], stops[i]) for i in at[:FOCUS].tolist() if i >= 0]
        rest = [slice(starts[i], stops[i]) for i in at[FOCUS:].tolist() if i >= 0]
        scores = np.zeros(n, np.int64)
        known, covered = np.zeros(n), np.zeros(n)
        for s in focus:  # a document has a term once, so no row comes twice in a slice
            scores[row[s]] += impact[s]
            known[row[s]] += approximate[s]
            covered[row[s]] += approximate[s] ** 2
        if rest:
            others = math.sqrt(len(rest)) * np.sqrt(np.maximum(squares - covered, 0) + 1e-9 * squares)
            survives = (known + others) * ROOM >= bar
            if not survives.any():
                continue
            for s in rest:
                scores[row[s]] += impact[s]
            scores[~survives] = 0
        good = np.flatnonzero(scores >= bar)
        if len(good):
            best.add(query, ids[good], scores[good])


def _search(scoring: _Scoring, bars: np.ndarray, k: int, shortest: float, longest: float):
    """Best documents of a task among those whose vectors are at least ``shortest`` and below ``longest``."""
    reach = np.sqrt([len(q) for q in scoring.queries])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(bars.copy(), k)
        for batch in batches:
            row, term, impact, squares = scoring.impacts(batch)
            length, ids = np.sqrt(squares), batch["doc_id"].to_numpy()
            chosen = np.flatnonzero((length >= shortest) & (length < longest) & (length > 0))
            chosen = chosen[np.argsort(-length[chosen], kind="stable")]
            rank = np.full(batch.num_rows, -1)
            rank[chosen] = np.arange(len(chosen))
            place = rank[row]
            order = np.lexsort((term, place // BUCKET))
            order = order[np.searchsorted(place[order] // BUCKET, 0):]
            place, term, impact = place[order], term[order], impact[order]
            cuts = np.searchsorted(place // BUCKET, np.arange(-(-len(chosen) // BUCKET) + 1))
            for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                docs = chosen[b * BUCKET:(b + 1) * BUCKET]
                active = np.flatnonzero(reach * length[docs[0]] * ROOM >= best.bars)
                if not len(active):
                    break
                _search_bucket(scoring, best, active, ids[docs], squares[docs], place[lo:hi] - b * BUCKET,
                               term[lo:hi], impact[lo:hi])
        yield from best.rows(scoring.item_ids)

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(rows: DataFrame, terms: DataFrame, k: int) -> DataFrame | None:
    """Ranked documents for the items of ``terms`` (``item_id``, ``term``), which fit in memory."""
    table = terms.toArrow()
    if not table.num_rows:
        return None
    vocabulary, slot = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
    vectors = materialize(rows.mapInArrow(
        _count_terms(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"), "term-counts")
    documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents:
        return None
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[found["term"].to_numpy()] = found["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()])
    items = table["item_id"].combine_chunks().dictionary_encode()
    code = items.indices.to_numpy()
    order = np.lexsort((-weights[slot], code))
    queries = np.split(slot[order], np.flatnonzero(np.diff(code[order])) + 1)
    scoring = _Scoring(weights, items.dictionary, queries, documents, length)

    result = RESULT.format(item=dict(terms.dtypes)["item_id"])
    cut = vectors.mapInArrow(scoring.lengths, "length double").agg(
        F.percentile_approx("length", 1 - LONGEST_SHARE)).first()[0]
    none = np.zeros(len(queries), np.int64)
    first = materialize(_ranked(vectors.mapInArrow(_search(scoring, none, k, cut, math.inf), result), k), "longest-vectors")
    # One number per item of the block.
    last = first.where(F.col("rank") == k).select("item_id", "score").toArrow()
    bars = none.copy()
    bars[pc.index_in(last["item_id"], items.dictionary).to_numpy()] = last["score"].to_numpy()
    others = vectors.mapInArrow(_search(scoring, bars, k, 0, cut), result)
    return _ranked(first.drop("rank").unionByName(others), k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, without
    regard to ASCII case. Rare terms weigh more, further occurrences count less,
    and so does a term of a long document. Equal scores are ranked by document id,
    which must be a whole number. Documents that share no term of any weight with an item are not
    returned. Null and empty texts have no terms; the texts of rows with one
    item id are taken together, and repeated document rows are ranked each. Empty
    tables give an empty result.
    """
    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    queries = text_rows(items, item_id_col, item_text_col)
    kind = dict(queries.dtypes)["doc_id"]
    terms = materialize(queries.mapInArrow(_item_terms, f"item_id {kind}, term long").distinct(), "item-terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    parts = [_search_block(rows, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    out = None
    for part in parts:
        if part is not None:
            out = part if out is None else out.unionByName(part)
    if out is None:
        out = docs.sparkSession.createDataFrame([], f"{RESULT.format(item=kind)}, rank int")
    return out.select("item_id", "rank", "doc_id", "score")
