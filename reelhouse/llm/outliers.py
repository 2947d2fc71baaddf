"""Quality rules: repeated-text limits and robust multivariate outliers.

Each document gets five plain statistics. Documents that are too short or
mostly repeat themselves fail at once. The others are compared with their peers
in the same language and source: the minimum-covariance-determinant estimate of
centre and covariance is fitted to the transformed statistics, and documents
whose Mahalanobis distance is too large are rejected.

The search for each estimate has several starts: mean and covariance of all rows,
and of a few rows drawn at random, which outliers that lie together can hardly
capture. A concentration step keeps the fraction ``support`` of a group's rows
that are nearest to the centre and fits mean and covariance to them. After two
steps the start with the smallest determinant goes on. All rows take part in every
step. They stay where they are; a step moves one row of sums per group, start and
task. Groups under ``min_group`` rows are judged by the estimate of their whole
language, and small languages by that of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import words as W
from reelhouse.llm.tables import text_rows
from reelhouse.session import materialize

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share")
# Spread below which a feature's differences mean nothing: it keeps groups whose
# rows nearly all agree in a feature from rejecting every other row.
LEAST_SPREAD = (0.5, 0.3, 0.05, 0.25, 0.25)
# Median of the chi-squared distribution with five degrees of freedom.
CHI2_MEDIAN = 4.3515
REPEAT_WINDOW = 8
# Rows in a random start, about, and how many groups' estimates are sent to all tasks at most (some 30 MB).
DRAWN = 4
BROADCAST_GROUPS = 10_000
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeated(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more, and which of them are not the first of their kind."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, any_ = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def block_stats(block: W.Block) -> dict[str, np.ndarray]:
    """The five statistics of each text of a block."""
    starts, ends, first = block.pieces()
    word_bytes = ~W.SPACES[block.data]
    n = len(block)

    line_start, line_end, line_first = block.pieces(W.NEWLINES)
    at = np.flatnonzero(word_bytes)
    with_word = np.searchsorted(at, line_end) > np.searchsorted(at, line_start)
    owner = W.owners(line_first)[with_word]
    lines = block.hashes(line_start[with_word], line_end[with_word])
    _, again = _repeated(W.mix(lines + owner.astype(np.uint64)))

    runs = W.windows(block.hashes(starts, ends), REPEAT_WINDOW)
    owner_w = W.owners(first)
    ok = np.flatnonzero(W.inside(first, REPEAT_WINDOW))
    twice, _ = _repeated(W.mix(runs[ok] + owner_w[ok].astype(np.uint64)))
    n_edges = len(starts) + 1
    step = np.bincount(ok[twice], minlength=n_edges) - np.bincount(ok[twice] + REPEAT_WINDOW, minlength=n_edges)
    covered = np.cumsum(step)[:-1] > 0
    return {
        "n_words": np.diff(first),
        "word_chars": block.count(word_bytes & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.count(_SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(owner[again], minlength=n),
        "n_repeat_words": np.bincount(owner_w[covered], minlength=n),
    }


def _stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, block in W.blocks(batch["text"]):
            part = batch.slice(lo, hi - lo)
            stats = {k: pa.array(v.astype(np.int64)) for k, v in block_stats(block).items()}
            yield pa.RecordBatch.from_pydict({k: part[k] for k in ("doc_id", "lang", "source")} | stats)


def text_statistics(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the five statistics of each text."""
    kinds = dict(rows.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in ("doc_id", "lang", "source")), *(f"{c} long" for c in STATS)])
    return rows.mapInArrow(_stats, schema)


def features() -> list[Column]:
    """The statistics on scales where ordinary documents form one round cloud."""
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    share = {"symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
             "dup_line_share": F.least(F.lit(1.0), 8 * F.col("n_dup_lines") / per_word),
             "repeat_share": F.col("n_repeat_words") / per_word}
    return [F.log1p("n_words").alias("log_words"), (F.col("word_chars") / per_word).alias("word_length"),
            *[F.sqrt(v).alias(k) for k, v in share.items()]]


def _distance() -> Column:
    """Squared Mahalanobis distance to the joined ``centre`` under ``precision``."""
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    d = len(FEATURES)
    terms = [off[i] * off[j] * F.col("precision")[i * d + j] * (1 if i == j else 2)
             for i in range(d) for j in range(i, d)]
    return sum(terms[1:], terms[0])


def _estimates(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre, inverse covariance and its determinant's logarithm of each group, from its sums."""
    d = len(FEATURES)
    floor = np.diag(np.square(LEAST_SPREAD))
    for g in groups:
        out = []
        for n, s, p in zip(g["n"], g["sums"], g["products"], strict=True):
            centre, cov = np.asarray(s) / n, np.zeros((d, d))
            cov[np.triu_indices(d)] = np.asarray(p) / n
            cov = cov + np.triu(cov, 1).T - np.outer(centre, centre) + floor
            out.append((centre.tolist(), np.linalg.inv(cov).ravel().tolist(), np.linalg.slogdet(cov)[1]))
        columns = dict(zip(("centre", "precision", "log_det"), map(list, zip(*out, strict=True)), strict=True)) if out else {}
        yield pd.DataFrame({"peers": g["peers"], "start": g["start"], "n": g["n"]} | columns,
                           columns=["peers", "start", "n", "centre", "precision", "log_det"])


def _fit(rows: DataFrame) -> DataFrame:
    x = [F.col(f) for f in FEATURES]
    pairs = [x[i] * x[j] for i in range(len(x)) for j in range(i, len(x))]
    sums = rows.groupBy("peers", "start").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(x)],
        *[F.sum(c).alias(f"p{i}") for i, c in enumerate(pairs)])
    packed = sums.select("peers", "start", "n", F.array(*[f"s{i}" for i in range(len(x))]).alias("sums"),
                         F.array(*[f"p{i}" for i in range(len(pairs))]).alias("products"))
    return materialize(packed.mapInPandas(_estimates, "peers string, start int, n long, centre array<double>, "
                                          "precision array<double>, log_det double"), "peer-estimates")


def robust_estimates(rows: DataFrame, support: float, steps: int, starts: int, few: bool) -> DataFrame:
    """``centre``, ``precision`` and ``log_det`` of each of the ``peers``, from rows of ``peers``, ``draw`` and features.

    ``draw`` is a number that differs between rows; it decides which ones a start draws.
    With ``few`` groups their estimates go to all tasks, else rows are joined by group.
    """
    def beside(table: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(table) if few else table, "peers")

    def concentrated(fit: DataFrame) -> DataFrame:
        cut = beside(fit).groupBy("peers", "start").agg(F.percentile_approx(_distance(), support, 1000).alias("cut"))
        return _fit(beside(fit.join(cut, ["peers", "start"])).where(_distance() <= F.col("cut")))

    fit = _fit(rows.withColumn("start", F.lit(0)))
    if starts > 1:
        sizes = fit.select("peers", "n", F.explode(F.sequence(F.lit(1), F.lit(starts - 1))).alias("start"))
        place = F.pmod(F.xxhash64("draw", "start"), F.lit(1 << 40)) / F.lit(1 << 40)
        fit = fit.unionByName(_fit(beside(sizes).where(place * F.col("n") < DRAWN)))
        for _ in range(2):
            fit = concentrated(fit)
        best = fit.groupBy("peers").agg(F.min(F.struct("log_det", "start")).alias("best"))
        fit = fit.join(best, "peers").where("start = best.start").drop("best")
    for _ in range(steps):
        fit = concentrated(fit)
    return fit.drop("start", "n")


def _peer_groups(rows: DataFrame, min_group: int) -> DataFrame:
    """For each language and source (``own``): the group that judges its rows, and all groups that learn from them."""
    language = Window.partitionBy("wide")  # one row per language and source, not per document
    sizes = rows.groupBy("own", F.to_json(F.struct("lang")).alias("wide")).agg(F.count(F.lit(1)).alias("n"))
    judge = F.when(F.col("n") >= min_group, F.col("own")).when(
        F.sum("n").over(language) >= min_group, F.col("wide")).otherwise(F.lit("all"))
    groups = materialize(sizes.withColumn("peers", judge), "peer-groups")
    any_small = not groups.where("peers = 'all'").isEmpty()
    learn = F.array(F.when(F.col("n") >= min_group, F.col("own")),
                    F.when(F.max(F.col("peers") == F.col("wide")).over(language), F.col("wide")),
                    F.when(F.lit(any_small), F.lit("all")))
    return groups.select("own", "peers", F.array_compact(learn).alias("learn"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", min_words: int = 20, max_repeat_percent: int = 30,
                  support: float = 0.75, steps: int = 3, starts: int = 8, cutoff: float = 60.0,
                  min_group: int = 200) -> DataFrame:
    """Statistics, distance to the peers and verdict of each document.

    ``cutoff`` bounds the squared distance, scaled so that its median is that
    of a normal cloud. Null and empty texts have no words and fail. Null
    languages and sources form groups of their own. Repeated rows each get the
    same result; an empty table gives an empty one.
    """
    rows = text_statistics(text_rows(docs, id_col, text_col, lang=lang_col, source=source_col))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("own", F.to_json(F.struct("lang", "source")))
    rows = materialize(rows, "text-statistics")
    passed = rows.where(~F.col("base_failed"))
    groups = materialize(_peer_groups(passed, min_group), "peer-groups")
    few = groups.count() <= BROADCAST_GROUPS
    small = F.broadcast if few else (lambda table: table)

    learning = passed.select("own", F.xxhash64("doc_id").alias("draw"), *features()).join(
        small(groups.select("own", F.explode("learn").alias("peers"))), "own").drop("own")
    learning = materialize(learning, "peer-features")
    fit = robust_estimates(learning, support, steps, starts, few)
    middle = learning.join(small(fit), "peers").groupBy("peers").agg(
        F.percentile_approx(_distance(), 0.5, 1000).alias("middle"))
    # The floor on the spread can make all distances tiny; they are never scaled up.
    scale = F.lit(CHI2_MEDIAN) / F.greatest("middle", F.lit(CHI2_MEDIAN / 4))
    judges = groups.select("own", "peers").join(fit.join(middle, "peers"), "peers").select(
        "own", "centre", "precision", scale.alias("scale"))
    judged = rows.select("*", *features()).join(small(materialize(judges, "peer-judges")), "own", "left")
    distance = F.when(~F.col("base_failed"), _distance() * F.col("scale"))
    return judged.withColumn("distance", distance).select(
        "doc_id", *STATS, "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"), "distance")
