"""Language identification by character models with interpolated Kneser-Ney smoothing.

One model per language predicts each character from the two before it. Letters
are lower-cased and everything else counts as a single space. Spark counts all
trigrams of all training texts and works out discounts, context totals and
probabilities; none is left out and none passes through the driver. Each
language's log probabilities and back-off weights are stored as arrays sorted
by n-gram key, in files of the shared work folder that tasks map into memory. The
language with the lowest cross-entropy per character wins, and a logistic curve
over the lead and the cross-entropy says how sure that is, which is the basis
for rejecting a text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import logistic
from reelhouse.llm.tables import file_store, in_training_part, text_rows
from reelhouse.session import materialize, work_dir

BITS = 21  # a code point fits, and three of them fit a 64-bit key
UNKNOWN = "und"
SLICE_CHARS = 1 << 20
FILE_ROWS = 1 << 24
# Share of the probability that every language leaves to characters of other languages.
UNSEEN_SHARE = 0.01


@lru_cache(maxsize=1)
def _fold() -> np.ndarray:
    """Each code point's lower-case letter, or a space."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        ch = chr(c)
        if ch.isalpha():
            low = ch.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of the texts, each between single spaces, and the text of each character."""
    text = "".join(f"  {t} " for t in texts)
    code = _fold()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 3 for t in texts])
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 32) | (code[:-1] != 32) | (owner[1:] != owner[:-1])
    return code[keep].astype(np.int64), owner[keep]


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all trigrams that lie in one text, and the text of each."""
    code, owner = _characters(texts)
    key = (code[:-2] << 2 * BITS) | (code[1:-1] << BITS) | code[2:]
    inside = owner[:-2] == owner[2:]
    return key[inside], owner[:-2][inside]


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in groups of about ``SLICE_CHARS``, with the place of each group's first."""
    group, size, begin = [], 0, 0
    for i, t in enumerate(texts):
        if group and size + len(t or "") > SLICE_CHARS:
            yield begin, group
            group, size, begin = [], 0, i
        group.append(t or "")
        size += len(t or "")
    if group:
        yield begin, group


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for begin, texts in _slices(batch["text"].to_pylist()):
            key, owner = trigrams(texts)
            own = langs[begin:begin + len(texts)]
            for lang in set(own):
                gram, n = np.unique(key[(own == lang)[owner]], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": n})


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays of each language lie.

    ``files`` has, for each of ``langs``, the first key and the path of every
    file, in order of the keys. The key of one, two or three characters leads to
    the log probability of the last one after the others; the inverted key (``~key``)
    leads to the log weight of the lower order after these characters.
    ``unseen`` is the log probability of a character that no text had.
    """

    langs: list[str]
    files: list[list[tuple[int, str]]]
    unseen: float
    curve: tuple[float, ...] = (0.0, 1.0, 0.0)


def _contexts(rows: DataFrame) -> DataFrame:
    """Per language and context: how often it occurs, the discount, and the weight of the lower order."""
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discount = F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5)
    totals = rows.groupBy("lang", F.shiftright("gram", BITS).alias("context")).agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    # One row per language; ``kneser_ney`` has checked their number.
    return totals.join(F.broadcast(rows.groupBy("lang").agg(discount.alias("discount"))), "lang").withColumn(
        "weight", F.col("discount") * F.col("kinds") / F.col("total"))


def _smoothed(rows: DataFrame, contexts: DataFrame, lower: DataFrame, order: int) -> DataFrame:
    """Probability of each n-gram's last character, given the ones before it."""
    parts = rows.select("lang", "gram", "n", F.shiftright("gram", BITS).alias("context"), _end(order).alias("end"))
    under = lower.select("lang", F.col("gram").alias("end"), F.col("p").alias("under"))
    own = F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total")
    return parts.join(contexts, ["lang", "context"]).join(under, ["lang", "end"]).select(
        "lang", "gram", (own + F.col("weight") * F.col("under")).alias("p"))


def _end(order: int) -> Column:
    """The n-gram without its first character."""
    return F.col("gram").bitwiseAND(F.lit((1 << (order - 1) * BITS) - 1))


def _array_writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write sorted rows as one file per language and ``FILE_ROWS`` rows, and list the files."""
    def stored(lang: str, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        store, place = file_store(folder)
        store.create_dir(place, recursive=True)
        name = f"{uuid.uuid4().hex}.arrow"
        with store.open_output_stream(f"{place}/{name}") as out, pa.ipc.new_file(out, whole.schema) as file:
            file.write_batch(whole)
        return pa.RecordBatch.from_pydict({"lang": [lang], "first": [whole["key"][0].as_py()], "path": [f"{folder}/{name}"]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, parts, size = None, [], 0
        for batch in batches:
            names = batch["lang"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            for lo, hi in pairwise(edges):
                if lo == hi:
                    continue
                if parts and (names[lo] != lang or size >= FILE_ROWS):
                    yield stored(lang, parts)
                    parts, size = [], 0
                lang, size = names[lo], size + hi - lo
                parts.append(batch.select(["key", "value"]).slice(lo, hi - lo))
        if parts:
            yield stored(lang, parts)
    return run


def kneser_ney(counts: DataFrame, max_languages: int = 1000) -> LanguageModel:
    """The model of every language in ``counts`` (``lang``, ``gram``, ``n``; one row per language and trigram).

    More than ``max_languages`` languages are an error: that column holds something else.
    Without any row the model knows no language.
    """
    langs = sorted(r["lang"] for r in counts.select("lang").distinct().limit(max_languages + 1).collect())
    if len(langs) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not langs:
        return LanguageModel([], [], 0.0)
    # Lower orders count in how many contexts something occurs, not how often.
    pairs = counts.groupBy("lang", _end(3).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    pairs = materialize(pairs, "language-pairs")
    letters = pairs.groupBy("lang", _end(2).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    unseen = UNSEEN_SHARE / (letters.select("gram").distinct().count() + 1)
    whole = F.broadcast(letters.groupBy("lang").agg(F.sum("n").alias("total")))
    single = letters.join(whole, "lang").select(
        "lang", "gram", ((1 - UNSEEN_SHARE) * F.col("n") / F.col("total") + unseen).alias("p"))
    after_one, after_two = _contexts(pairs), _contexts(counts)
    double = _smoothed(pairs, after_one, single, 2)
    triple = _smoothed(counts, after_two, double, 3)
    rows = triple.unionByName(double).unionByName(single)
    for contexts in (after_one, after_two):
        rows = rows.unionByName(contexts.select("lang", F.bitwise_not("context").alias("gram"), F.col("weight").alias("p")))
    arrays = rows.select("lang", F.col("gram").alias("key"), F.log("p").cast("float").alias("value"))
    arrays = arrays.repartitionByRange("lang", "key").sortWithinPartitions("lang", "key")
    folder = work_dir(counts.sparkSession, "language-arrays")
    # A few rows per language and task; the arrays themselves stay in the files.
    listed = materialize(arrays.mapInArrow(_array_writer(folder), "lang string, first long, path string"), "language-files")
    files = {lang: [] for lang in langs}
    for r in listed.orderBy("first").collect():
        files[r["lang"]].append((r["first"], r["path"]))
    return LanguageModel(langs, [files[lang] for lang in langs], float(np.log(unseen)))


@lru_cache(maxsize=1 << 12)
def _arrays(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a file, mapped into memory where the folder is mounted."""
    store, name = file_store(path)
    local = isinstance(store, pafs.LocalFileSystem)
    batch = pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name)).get_batch(0)
    return batch["key"].to_numpy(), batch["value"].to_numpy()


def _look_up(files: list[tuple[int, str]], keys: np.ndarray) -> np.ndarray:
    """The value of each key, NaN where there is none."""
    out = np.full(len(keys), np.nan, np.float32)
    part = np.searchsorted(np.array([first for first, _ in files], np.int64), keys, "right") - 1
    for p in np.unique(part[part >= 0]):
        mine = np.flatnonzero(part == p)
        stored, value = _arrays(files[p][1])
        at = np.minimum(np.searchsorted(stored, keys[mine]), len(stored) - 1)
        out[mine] = np.where(stored[at] == keys[mine], value[at], np.nan)
    return out


def log_probability(model: LanguageModel, lang: int, keys: np.ndarray) -> np.ndarray:
    """Log probability of each trigram's last character in one language."""
    files, out, rest, weight = model.files[lang], np.empty(len(keys)), np.arange(len(keys)), np.zeros(len(keys))
    for order in (3, 2, 1):
        part = keys[rest] & (1 << order * BITS) - 1
        value = _look_up(files, part)
        known = ~np.isnan(value)
        out[rest[known]] = value[known] + weight[rest[known]]
        rest, part = rest[~known], part[~known]
        if order > 1:
            # Not seen after these characters: their weight of the next lower order, if they ever led to any.
            weight[rest] += np.nan_to_num(_look_up(files, ~(part >> BITS)))
    out[rest] = model.unseen + weight[rest]
    return out


def measure(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the best language (-1 without letters), its lead and its cross-entropy."""
    best, lead, entropy = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
    for begin, group in _slices(texts if model.langs else []):
        key, owner = trigrams(group)
        kinds, kind = np.unique(key, return_inverse=True)
        size = np.bincount(owner, minlength=len(group))
        letters = np.bincount(owner, (key & (1 << BITS) - 1) != 32, len(group)) > 0
        total = np.stack([np.bincount(owner, log_probability(model, i, kinds)[kind], len(group))
                          for i in range(len(model.langs))], 1)
        per_char = -total / np.maximum(size, 1)[:, None]
        order = np.sort(per_char, axis=1)
        part = slice(begin, begin + len(group))
        best[part] = np.where(letters, per_char.argmin(1), -1)
        if len(model.langs) > 1:
            lead[part] = (order[:, 1] - order[:, 0]) * np.sqrt(size)
        entropy[part] = order[:, 0]
    return best, lead, entropy


def trigram_counts(rows: DataFrame) -> DataFrame:
    """How often each trigram occurs in the texts of each language (``lang``, ``gram``, ``n``)."""
    counts = rows.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       curve_rows: int = 5000) -> LanguageModel:
    """Learn from the training part of ``docs``, rows without a language left out.

    All of its texts and all of their trigrams count. The curve is fitted on the
    ``curve_rows`` documents with the smallest hashes.
    """
    rows = text_rows(docs, id_col, text_col, lang=lang_col)
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & in_training_part(F.col("doc_id")))
    model = kneser_ney(materialize(trigram_counts(rows), "trigram-counts"))
    if not model.langs:
        return model

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, lead, entropy = measure(model, batch["text"].to_pylist())
            right = [b >= 0 and model.langs[b] == g for b, g in zip(best, batch["lang"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"right": np.array(right, np.int32), "lead": lead, "entropy": entropy})

    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(curve_rows).distinct()
    sample = rows.join(F.broadcast(chosen), "doc_id").select("text", "lang")
    curve = sample.mapInArrow(measured, "right int, lead double, entropy double").toPandas()
    x = np.column_stack([np.ones(len(curve)), curve["lead"], curve["entropy"]])
    weights = logistic.fit(x, curve["right"].to_numpy(float))
    return replace(model, curve=tuple(weights))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                     least_score: float = 0.5) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` (score below ``least_score``).

    Null texts and texts without a letter give ``und`` with score 0, and so does
    every text if the model knows no language. Equal texts get equal answers; an
    empty table gives an empty one.
    """
    rows = text_rows(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.langs, UNKNOWN], object)
        for batch in batches:
            best, lead, entropy = measure(model, batch["text"].to_pylist())
            x = np.column_stack([np.ones(len(best)), lead, entropy])
            score = np.where(best < 0, 0.0, logistic.probability(x, np.array(model.curve)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": pa.array(names[best], pa.string()),
                                              "score": score, "rejected": score < least_score})

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double, rejected boolean")
