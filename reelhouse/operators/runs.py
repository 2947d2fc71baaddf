"""Per-run and per-product statistics of the crawl.

Runs are ordered by start time (ties by run_id). Statistics that depend on
what earlier runs finished are computed per id rather than per run: every id
gets the rank of the first run (0 = already stored or in the ledger) that
finished it, and per-run figures follow from running sums over a table with
one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.batches import completed_ids, place_in_batches
from reelhouse.operators.ordering import with_sequence
from reelhouse.functions.products import integer_field, parse_json
from reelhouse.operators.outcomes import PENDING, fetch_statuses, settle_fetches
from reelhouse.schemas import BATCH_SIZE


def ranked_runs(runs: DataFrame) -> DataFrame:
    """crawl_runs with ``run_rank`` 1..n in start order, ties by run_id."""
    return with_sequence(runs, [F.col("started_at"), F.col("run_id")], "run_rank")


def run_summary(runs: DataFrame, attempts: DataFrame, batch_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run: ids completed at its start, fetches, elapsed seconds and outcome counts."""
    ranked = ranked_runs(runs).select("run_id", "started_at", "finished_at", "run_rank")
    # One settlement serves both the status counts and the ids of OK bodies. The id is
    # read before the shuffle, so that no body is moved.
    with_id = attempts.withColumn("body_id", integer_field(parse_json(F.col("body")), "id"))
    settled = settle_fetches(with_id, keep=("body_id",))
    statuses = settled.select("fetch_id", "run_id", "pid", F.coalesce("status", F.lit(PENDING)).alias("status"))
    per_run = statuses.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("to_process"),
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.count_if(F.col("status").startswith("FAIL (")).alias("fail"),
        F.count_if(F.col("status") == "404").alias("not_found"),
        F.count_if(F.col("status") == PENDING).alias("pending"),
    )
    # Ids finished by each run: the stored id of OK bodies, the pid of 404 and FAIL.
    run_rank = ranked.select("run_id", "run_rank")
    ok_ids = (settled.where(F.col("status") == "OK").select("run_id", F.col("body_id").alias("pid"))
              .where(F.col("pid").isNotNull()))
    failed_ids = statuses.where((F.col("status") == "404") | F.col("status").startswith("FAIL (")).select("run_id", "pid")
    finished = ok_ids.unionByName(failed_ids).join(run_rank, "run_id").select("pid", "run_rank")
    base = completed_ids(batch_files, ledger).select("pid", F.lit(0).cast("long").alias("run_rank"))
    first = base.unionByName(finished).groupBy("pid").agg(F.min("run_rank").alias("first_rank"))
    per_rank = first.groupBy(F.col("first_rank").alias("run_rank")).agg(F.count(F.lit(1)).alias("ids"))
    # One row per rank (0 and every run): completed before rank k = ids first finished below k.
    ranks = run_rank.join(per_rank, "run_rank", "full").fillna(0, ["ids"])
    cum = running_total(ranks, "run_rank", "ids", "_through")
    before = cum.where(F.col("run_id").isNotNull()).select(
        "run_id", (F.col("_through") - F.col("ids")).cast("long").alias("completed_on_start"))
    secs = F.expr("timestampdiff(MICROSECOND, started_at, finished_at)") / F.lit(1e6)
    out = (ranked.join(per_run, "run_id", "left").join(before, "run_id", "left")
           .select("run_id", "completed_on_start",
                   F.coalesce("to_process", F.lit(0)).cast("long").alias("to_process"),
                   secs.cast("double").alias("seconds"),
                   *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("ok", "fail", "not_found", "pending")]))
    return out


def attempts_per_product(attempts: DataFrame) -> DataFrame:
    """Per requested product: fetches, distinct attempts, outcomes and throttled attempts."""
    per_fetch = fetch_statuses(attempts).groupBy("pid").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.count_if(F.col("status") == "404").alias("not_found"),
        F.count_if(F.col("status").startswith("FAIL (")).alias("failed"),
        F.count_if(F.col("status") == PENDING).alias("pending"),
    )
    # Copies are collapsed per attempt_id before counting, with partial aggregation.
    distinct_attempts = attempts.groupBy("pid", "attempt_id").agg(
        F.bool_or(F.coalesce(F.col("http_status") == 429, F.lit(False))).alias("t"))
    per_attempt = distinct_attempts.groupBy("pid").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("t").alias("throttled"))
    return per_fetch.join(per_attempt, "pid").select(
        "pid", "fetches", "attempts", "ok", "not_found", "failed", "pending", "throttled")


def replay_runs(runs: DataFrame, attempts: DataFrame, batch_files: DataFrame, ledger: DataFrame,
                start_batch: int, fill: int, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch placement from applying the recorded runs in start order to the stored state.

    An id is placed by the first run that finishes it, if that run fetched it
    OK and it was not already completed; runs continue each other's numbering,
    so the whole replay is one numbering in (run order, pid).
    """
    rank = ranked_runs(runs).select("run_id", "run_rank")
    finished = (fetch_statuses(attempts).where(F.col("status") != PENDING)
                .join(rank, "run_id")
                .select("pid", "run_id", "run_rank", "fetch_id",
                        (F.col("status") != "OK").cast("int").alias("not_ok")))
    # (run_rank, not_ok, fetch_id) packed into one exact decimal key, so the smallest
    # key per pid is a hash aggregation over fixed-width buffers.
    wide = "decimal(38,0)"
    two64 = F.lit(str(2 ** 64)).cast(wide)
    key = ((F.col("run_rank") * 2 + F.col("not_ok")).cast(wide) * two64
           + (F.col("fetch_id").cast(wide) + F.lit(str(2 ** 63)).cast(wide)))
    first = finished.groupBy("pid").agg(F.min(key).alias("k"), F.min_by("run_id", key).alias("run_id"))
    low = F.col("k") % two64
    high = ((F.col("k") - low) / two64).cast("long")
    placed = (first.select("pid", "run_id", (high % 2).alias("not_ok"), (high / 2).cast("long").alias("run_rank"),
                           (low - F.lit(str(2 ** 63)).cast(wide)).cast("long").alias("fetch_id"))
              .where(F.col("not_ok") == 0)
              .join(completed_ids(batch_files, ledger).select("pid"), "pid", "left_anti"))
    out = place_in_batches(placed, [F.col("run_rank"), F.col("pid")], start_batch, fill, batch_size)
    return out.select("fetch_id", "run_id", "pid", "batch", "position")


def pending_after_all_runs(valid_lines: DataFrame, attempts: DataFrame, batch_files: DataFrame,
                           ledger: DataFrame) -> DataFrame:
    """Valid id lines whose id no run or stored state has finished."""
    statuses = fetch_statuses(attempts).select("pid", "status")
    flags = (statuses.select("pid", (F.col("status") != PENDING).alias("fin"), F.lit(True).alias("att"))
             .unionByName(completed_ids(batch_files, ledger).select("pid", F.lit(True).alias("fin"),
                                                                     F.lit(False).alias("att")))
             .groupBy("pid").agg(F.bool_or("fin").alias("fin"), F.bool_or("att").alias("att")))
    joined = valid_lines.join(flags, "pid", "left")
    return (joined.where(~F.coalesce(F.col("fin"), F.lit(False)))
            .select("line_no", "pid", (~F.coalesce(F.col("att"), F.lit(False))).alias("never_fetched")))


def batch_stats(placed: DataFrame, start_batch: int, fill: int) -> DataFrame:
    """Per touched batch: items afterwards (old fill of the open batch plus new) and new items."""
    per = placed.groupBy("batch").agg(F.count(F.lit(1)).alias("ok_new"))
    old = F.when(F.col("batch") == F.lit(start_batch), F.lit(fill)).otherwise(F.lit(0))
    return per.select("batch", (old + F.col("ok_new")).cast("long").alias("ok_total"), "ok_new")


def running_total(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Running sum over a per-run table (one row per run, so one task suffices)."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(value).over(w))


LATENCY_QUANTILES = (0.5, 0.9, 0.99)


def fetch_latency_by_status(attempts: DataFrame, quantiles=LATENCY_QUANTILES,
                            accuracy: int = 10000) -> DataFrame:
    """Per (run, final status): attempts and approximate percentiles of their latency.

    Latency is recorded_at - requested_at in seconds, over every distinct
    attempt of the fetches that ended with that status (PENDING included).
    Percentiles come from a mergeable sketch, so a run holding most attempts
    is still aggregated partially in every task.
    """
    statuses = fetch_statuses(attempts).select("fetch_id", "status")
    distinct = attempts.groupBy("attempt_id").agg(
        F.min("fetch_id").alias("fetch_id"), F.min("run_id").alias("run_id"),
        F.min(F.expr("timestampdiff(MICROSECOND, requested_at, recorded_at)") / F.lit(1e6)).alias("latency"))
    joined = distinct.join(statuses, "fetch_id")
    qs = [float(q) for q in quantiles]
    agg = joined.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.percentile_approx("latency", qs, accuracy).alias("p"))
    return agg.select("run_id", "status", "attempts",
                      *[F.col("p")[i].alias(f"p{int(q * 100)}_seconds") for i, q in enumerate(qs)])
