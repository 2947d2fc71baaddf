"""Similarity join on word shingles, with a size-aware split into light and heavy sets.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Equal sets are merged first. Then every set emits keys such that two
sets that link are sure to share one:

* light (small) sets: the hash of the whole set and of each subset that misses
  one shingle. Sets so small can differ in one shingle each, no more.
* heavy (large) sets: the hashes are dealt into more parts than the shingles in
  which linked sets of that size can differ, so at least one part is equal. The
  content of a part is the key of an inverted list.

``light_limit`` puts the boundary where subsets stop being cheaper than lists.

No list is ever expanded into all its pairs. Its best connected set is compared
with the others; once linked sets have merged, only sets of a list that are
still apart are compared with each other. Short parity sketches come first, then the number
of lists that both are in, then sketches that grow with the set: the difference of
sketches can't exceed that of the sets. The texts of the pairs that remain decide, so the result is that of comparing all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import words as W
from reelhouse.llm.components import components
from reelhouse.llm.tables import likely_among, text_rows
from reelhouse.session import materialize

SPARE_PARTS = 2
SKETCH_WORDS = 8
# Sets with more shingles get a long sketch as well: two to four bits for each shingle.
SHORT_SKETCH = 200
# Reading one shingle of a listed set again costs about as much as one more key.
SCAN_COST = 1.0
_U = np.uint64
Batches = Iterator[pa.RecordBatch]


def most_apart(larger: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The most shingles in which two linked sets of at most this size can differ."""
    return 2 * larger * (100 - percent) // (100 + percent)


def size_bands(percent: int, top: int = 1 << 40) -> np.ndarray:
    """Largest size of each band; linked sets lie in the same or in neighbouring bands.

    Wide bands have more parts than their small sets need, narrow ones put more
    sets near an end, where they need the parts of the next band too. A band that
    grows by half gives the fewest keys at 90 percent.
    """
    ends = [1]
    while ends[-1] < top:
        ends.append(max(100 * (ends[-1] + 1) // percent, 3 * ends[-1] // 2))
    return np.array(ends)


def spare_parts(ends: np.ndarray, percent: int) -> np.ndarray:
    """Parts of each band beyond those that must be equal: about as many as its smallest sets leave empty.

    Sets with more empty parts than that have to list the empty ones, where they
    meet most others of their band. At lower percentages parts hold fewer shingles.
    """
    apart = most_apart(ends, percent)
    least = percent * (np.concatenate([[0], ends[:-1]]) + 1) / 100
    spare = np.full(len(ends), SPARE_PARTS)
    for _ in range(8):
        parts = apart + 1 + spare
        empty = parts * np.exp(-least / parts)
        spare = np.clip(np.ceil(empty + 2 * np.sqrt(empty)).astype(np.int64), SPARE_PARTS, np.maximum(SPARE_PARTS, apart // 3))
    return spare


def light_limit(percent: int) -> int:
    """Largest size for which one missing shingle per set is enough and subsets cost least."""
    n = 1
    while ((100 - percent) * (n + 1) // 100 <= 1
           and n + 2 <= most_apart(n + 1, percent) + 1 + SPARE_PARTS + SCAN_COST * (n + 1)):
        n += 1
    return n


def shingle_sets(block: W.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts of a block, and where each text's begin.

    A text with fewer words than ``size`` has its whole sequence as one shingle.
    """
    starts, ends, first = block.pieces()
    hashes, owner = block.hashes(starts, ends), W.owners(first)
    ok = W.inside(first, size)
    values, of = W.windows(hashes, size)[ok], owner[:len(ok)][ok]
    counts = np.diff(first)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            values = np.concatenate([values, W.mix(W.windows(hashes, n)[first[short]] + _U(n))])
            of = np.concatenate([of, short])
    order = np.argsort(of, kind="stable")
    values, of = values[order], of[order]
    edges = np.searchsorted(of, np.arange(len(block) + 1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return values[new], np.searchsorted(of[new], np.arange(len(block) + 1))


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring edges, 0 where there are none."""
    total = np.concatenate([np.zeros(1, _U), np.cumsum(values, dtype=_U)])
    return total[edges[1:]] - total[edges[:-1]]


def _set_ids(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return W.mix(_sums(W.mix(values), edges) + np.diff(edges).astype(_U))


def _long_sketches(values: np.ndarray, edges: np.ndarray) -> pa.ListArray:
    """Parity bits of each set with more than ``SHORT_SKETCH`` shingles, null for the others.

    A set has a power of two of bits. Folding its second half onto the first gives
    the sketch of half as many bits, so sets of neighbouring lengths can be compared.
    """
    sizes = np.diff(edges)
    large = sizes > SHORT_SKETCH
    bits = np.where(large, 1 << np.ceil(np.log2(2 * np.maximum(sizes, 1))).astype(np.int64), 0)
    offset = np.concatenate([[0], np.cumsum(bits)])
    owner = W.owners(edges)
    chosen = large[owner]
    of = owner[chosen]
    place = offset[of] + ((values[chosen] >> _U(16)) & (bits[of] - 1).astype(_U)).astype(np.int64)
    odd = np.bincount(place, minlength=int(offset[-1])) & 1
    words = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offset // 64, pa.int32()), pa.array(words), mask=pa.array(~large))


def _describe(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        bits = 64 * SKETCH_WORDS
        for batch in batches:
            for lo, hi, block in W.blocks(batch["text"], lower=True):
                values, edges = shingle_sets(block, size)
                owner, n = W.owners(edges), len(block)
                odd = np.bincount(owner * bits + (values >> _U(32)).astype(np.int64) % bits, minlength=n * bits) & 1
                sketch = np.packbits(odd.astype(np.uint8).reshape(n, bits), axis=1).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(lo, hi - lo), "text_key": batch["text_key"].slice(lo, hi - lo),
                    "n_shingles": np.diff(edges),
                    "set_id": _set_ids(values, edges).view(np.int64), "long": _long_sketches(values, edges),
                    **{f"s{i}": np.ascontiguousarray(sketch[:, i]) for i in range(SKETCH_WORDS)}})

    return run


def _part_keys(values: np.ndarray, edges: np.ndarray, sizes: np.ndarray, percent: int,
               shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and key of each part of each set, for its own band (``shift`` 0) or the next one."""
    ends = size_bands(percent)
    band = np.searchsorted(ends, sizes) + shift
    spare = spare_parts(ends, percent)[band]
    parts = most_apart(ends[band], percent) + 1 + spare
    owner = W.owners(edges)
    offset = np.concatenate([[0], np.cumsum(parts)])
    # Sorted hashes fall into parts in order, so each part is one stretch.
    part = ((values >> _U(32)) * parts[owner].astype(_U) >> _U(32)).astype(np.int64) + offset[owner]
    cuts = np.searchsorted(part, np.arange(offset[-1] + 1))
    of = np.repeat(np.arange(len(sizes)), parts)
    number = np.arange(offset[-1]) - offset[of]
    key = W.mix(_sums(W.mix(values), cuts) + W.mix((number * 1024 + band[of] + 1).astype(_U)))
    empty = np.diff(cuts) == 0
    # With few empty parts an equal part with content is certain; only a set with many needs the empty ones.
    many = np.bincount(of[empty], minlength=len(sizes)) > spare
    keep = ~empty | many[of]
    return of[keep], key[keep]


def _subset_keys(values: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and key of each whole set and of each subset that misses one shingle."""
    spread, sizes, owner = W.mix(values), np.diff(edges).astype(_U), W.owners(edges)
    total = _sums(spread, edges)
    whole = W.mix(total + sizes)
    return (np.concatenate([np.arange(len(sizes)), owner]),
            np.concatenate([whole, W.mix(total[owner] - spread + sizes[owner] - _U(1))]))


def _subsets(values: np.ndarray, edges: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and edges of the chosen sets alone."""
    keep = chosen[W.owners(edges)]
    return values[keep], np.concatenate([[0], np.cumsum(np.diff(edges)[chosen])])


def _keys(size: int, percent: int) -> Callable[[Batches], Batches]:
    """The keys of each different set of a task, once."""
    limit = light_limit(percent)

    def run(batches: Batches) -> Batches:
        done: set[int] = set()
        for batch in batches:
            for _, _, block in W.blocks(batch["text"], lower=True):
                values, edges = shingle_sets(block, size)
                ids = _set_ids(values, edges)
                new = np.zeros(len(ids), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= np.fromiter((i not in done for i in ids.tolist()), bool, len(ids))
                done.update(ids[new].tolist())
                values, edges = _subsets(values, edges, new)
                sizes, ids = np.diff(edges), ids[new]
                light = (sizes > 0) & (sizes <= limit)
                heavy = sizes * 100 >= percent * (limit + 1)  # light sets near the boundary also meet heavy ones
                out = []
                if light.any():
                    of, key = _subset_keys(*_subsets(values, edges, light))
                    out.append((ids[light][of], key))
                if heavy.any():
                    ends = size_bands(percent)
                    # Only sets near the end of their band can link with larger ones of the next.
                    near_end = heavy & (100 * sizes >= percent * (ends[np.searchsorted(ends, sizes)] + 1))
                    for shift, chosen in enumerate((heavy, near_end)):
                        of, key = _part_keys(*_subsets(values, edges, chosen), sizes[chosen], percent, shift)
                        out.append((ids[chosen][of], key))
                for set_id, key in out:
                    yield pa.RecordBatch.from_pydict({"key": key.view(np.int64), "set_id": set_id.view(np.int64)})

    return run


def _overlap(size: int, percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        def sets(texts: pa.Array) -> Iterator[np.ndarray]:
            for _, _, block in W.blocks(texts, lower=True):
                values, edges = shingle_sets(block, size)
                yield from (values[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True))

        for batch in batches:
            ok = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(sets(batch["text_a"]), sets(batch["text_b"]), strict=True)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                ok[i] = 100 * both >= percent * (len(a) + len(b) - both)
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"]}).filter(pa.array(ok))

    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and short sketches of two sets leave room for a link."""
    apart = sum((F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(1, SKETCH_WORDS)),
                F.bit_count(F.col(f"{a}.s0").bitwiseXOR(F.col(f"{b}.s0"))))
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    room = (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent)
    return (100 * small >= percent * large) & (apart * (100 + percent) <= room)


def _share_enough(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether two sets are in as many common lists as linked sets of their sizes must be.

    Both are dealt into the parts of the larger one's band. Each shingle in which they
    differ changes one part at most, and no more equal parts than the spare ones are
    empty and unlisted. Large sets that share a common passage alone fall short of that.
    """
    larger = F.greatest(n_a, n_b)
    bands = F.array(*[F.struct(F.lit(end).alias("end"), F.lit(most_apart(end, percent)).alias("apart"))
                      for end in size_bands(percent).tolist()])
    apart = F.filter(bands, lambda band: band["end"] >= larger)[0]["apart"]
    return (larger <= light_limit(percent)) | ((apart + 1 - shared) * (100 + percent) <= (n_a + n_b) * (100 - percent))


def _long_difference(x: Column, y: Column) -> Column:
    """In how many bits two long sketches differ; null if a set has none."""
    def folded(sketch: Column, other: Column) -> Column:
        half = (F.size(sketch) / 2).cast("int")
        return F.when(F.size(sketch) > F.size(other), F.zip_with(
            F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(sketch)

    each = F.zip_with(folded(x, y), folded(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(each, F.lit(0), lambda total, n: total + n)


def _confirmed(pairs: DataFrame, sets: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose texts reach the threshold; only texts that some pair needs are fetched."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("long").alias(f"long_{side}")), side)
    apart = _long_difference(F.col("long_a"), F.col("long_b")) * (100 + percent)
    may_link = apart <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    pairs = materialize(pairs.where(F.coalesce(may_link, F.lit(True))).select("a", "b"), "likely-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = materialize(sets.join(ends, "set_id").select("doc_id", "text_key", "set_id"), "wanted-texts")
    texts = likely_among(rows, wanted, "doc_id").join(wanted, ["doc_id", "text_key"]).dropDuplicates(["set_id"])
    texts = materialize(texts.select("set_id", "text"), "candidate-texts")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_overlap(size, percent), "a long, b long")


def linked_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                  percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two texts link when they share at least ``percent`` of their shingles of ``size`` words.
    Words are compared without regard to ASCII case. Null texts and texts
    without words have no shingles and link with nothing. Repeated rows come
    back once each with the same result; an empty table gives an empty one.
    """
    # The hash tells different texts of one id apart.
    rows = text_rows(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    sketch = [f"s{i}" for i in range(SKETCH_WORDS)]
    kind = dict(rows.dtypes)["doc_id"]
    described = materialize(rows.mapInArrow(_describe(size), f"doc_id {kind}, text_key long, n_shingles long, set_id long, "
                                            "long array<long>, " + ", ".join(f"{s} long" for s in sketch)), "shingle-sets")
    full = described.where("n_shingles > 0")
    sets = full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min_by("text_key", "doc_id").alias("text_key"),
                                      F.max("n_shingles").alias("n"),
                                      F.first("long").alias("long"), *[F.max(s).alias(s) for s in sketch])
    sets = materialize(sets, "distinct-sets")

    # Lists that hold at least two different sets, each set with the number of such lists it is in.
    # A task sends each set once, however many copies it has read, so copies don't gather at a key.
    of_key = Window.partitionBy("key")
    listed = rows.select("text").mapInArrow(_keys(size, percent), "key long, set_id long").withColumns(
        {"low": F.min("set_id").over(of_key), "high": F.max("set_id").over(of_key)})
    listed = materialize(listed.where("low <> high").select("key", "set_id").distinct(), "inverted-lists")
    degree = listed.groupBy("set_id").agg(F.count(F.lit(1)).alias("degree"))
    known = materialize(degree.join(sets, "set_id").select("set_id", "n", *sketch), "candidate-sets")

    ranked = listed.join(degree, "set_id")
    centre = ranked.groupBy("key").agg(F.max_by("set_id", F.struct("degree", "set_id")).alias("centre"))
    stars = listed.join(centre, "key").where("set_id <> centre").select(
        F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
    stars = stars.join(known.alias("x"), F.col("a") == F.col("x.set_id")).join(
        known.alias("y"), F.col("b") == F.col("y.set_id")).where(_may_link("x", "y", percent)).select("a", "b")
    links = materialize(_confirmed(stars, sets, rows, size, percent), "star-links")
    roots = components(links)

    # Sets of one list that are still apart.
    def rooted(table: DataFrame, by: DataFrame) -> DataFrame:
        return table.join(by.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id"))

    placed = rooted(listed, roots)
    open_keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = placed.join(open_keys.select("key"), "key").join(known, "set_id")
    apart = materialize(apart, "sets-apart")
    x, y = apart.alias("x"), apart.alias("y")
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") < F.col("y.root")) & _may_link("x", "y", percent))
    # Sets that are apart have all their common lists here, so these can be counted.
    rest = rest.groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.max("x.n").alias("n_a"), F.max("y.n").alias("n_b"))
    rest = rest.where(_share_enough(F.col("shared"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
    more = _confirmed(rest, sets, rows, size, percent)
    roots = components(links.unionByName(more))

    groups = rooted(sets.select("set_id", "doc_id"), roots)
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_set = groups.join(smallest, "root").select("set_id", "component_id")
    # Texts without shingles are not looked up, so they can't gather in one task.
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id").select(
        "doc_id", "n_shingles", "component_id").unionByName(alone)
