"""Fetch outcomes: classify attempts, settle each fetch, route and schedule retries.

A fetch is one queued id of one run; its attempts are numbered from 1 and at
most ``max_attempts`` count. Copies of an attempt record share its
attempt_id, and a repeated attempt number is decided by the smaller
attempt_id. The first attempt that answered OK (200 with a JSON object body)
or 404 decides the fetch. A fetch that used every attempt without that fails
with the class of its last exception, or ``Unknown``; the rest are pending.

Everything is one hash aggregation keyed by fetch_id. A fetch has a handful
of attempts, so the key has no hot values even when one product is throttled
in a large share of the rows, and partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.products import is_json_object, parse_json, product_struct
from reelhouse.functions.text import failure_label
from reelhouse.schemas import BACKOFF_BASE, MAX_ATTEMPTS

# Attempt kinds, in the order the rules test them.
OK, NOT_FOUND, EXCEPTION, PLAIN = 1, 2, 3, 4

PENDING = "PENDING"

# What products are read from: columns of the deciding attempt.
ANSWER_COLUMNS = ("body", "requested_at")


def attempt_kind(http_status: Column, error_type: Column, body: Column) -> Column:
    """Kind of one attempt: OK, NOT_FOUND, EXCEPTION or PLAIN."""
    ok = (http_status == 200) & error_type.isNull() & is_json_object(parse_json(body))
    return (F.when(F.coalesce(ok, F.lit(False)), F.lit(OK))
            .when(F.coalesce(http_status == 404, F.lit(False)), F.lit(NOT_FOUND))
            .when(error_type.isNotNull() | F.coalesce(http_status == 200, F.lit(False)), F.lit(EXCEPTION))
            .otherwise(F.lit(PLAIN)))


# How the wait before the next attempt is set: by the Retry-After header, jittered
# between base^a and base^(a+1), or exactly base^a.
WAIT_HEADER, WAIT_JITTER, WAIT_POWER = 0, 1, 2

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def attempt_view(attempts: DataFrame) -> DataFrame:
    """Attempts with their kind and wait rule, as small fixed-width columns."""
    kind = attempt_kind(F.col("http_status"), F.col("error_type"), F.col("body"))
    retry_after = F.trim(F.col("retry_after"))
    is_429 = F.coalesce(F.col("http_status") == 429, F.lit(False))
    header = is_429 & F.coalesce(retry_after.rlike(_NUMBER), F.lit(False)) & (F.col("kind") != EXCEPTION)
    jitter = (F.col("kind") == EXCEPTION) | (is_429 & F.col("retry_after").isNull())
    wait_code = F.when(header, WAIT_HEADER).when(jitter, WAIT_JITTER).otherwise(WAIT_POWER)
    # Truncated toward zero, as a whole number of seconds.
    header_secs = F.when(header, retry_after.try_cast("double").cast("long").cast("double"))
    exc_class = F.when(F.col("kind") == EXCEPTION, F.coalesce(F.col("error_type"), F.lit("Unknown")))
    return (attempts.withColumn("kind", kind)
            .withColumn("wait_code", wait_code)
            .withColumn("header_secs", header_secs)
            .withColumn("exc_class", exc_class)
            .withColumn("exc_hash", F.xxhash64("exc_class")))


def _per_fetch_list(rows: DataFrame, payload: list[str]) -> DataFrame:
    """Per fetch, the distinct (attempt_id, payload...) of a small subset of its attempts."""
    return rows.groupBy("fetch_id").agg(F.collect_set(F.struct("attempt_id", *payload)).alias("_list"))


def _pick(list_col: str, attempt_id: Column, field: str) -> Column:
    return F.get(F.filter(F.col(list_col), lambda e: e.getField("attempt_id") == attempt_id), 0).getField(field)


def settle_fetches(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per fetch_id with its settled status (null while pending).

    Columns: fetch_id, run_id, pid, status, decided_attempt, decided_id,
    last_attempt, last_kind, last_wait_code, last_header_secs,
    last_recorded_at (latest recorded_at of any attempt), and the columns of
    ``attempts`` named in ``keep``, taken from the deciding attempt of OK fetches.

    The main aggregation keeps only fixed-width values per attempt slot (the
    exception class as a 64-bit hash), so Spark plans it as a hash aggregation
    with partial aggregation. Class names come from a dictionary with one row
    per class. Kept columns, which may be text, are gathered per fetch from just
    the OK rows and joined on fetch_id; both sides are partitioned by fetch_id.
    """
    # Attempts outside 1..max_attempts fill no slot, so their fetch stays pending.
    v = attempt_view(attempts)
    aggs = [F.min("run_id").alias("run_id"), F.min("pid").alias("pid"),
            F.max("recorded_at").alias("last_recorded_at")]
    for a in range(1, max_attempts + 1):
        here = F.col("attempt") == a
        order = F.when(here, F.col("attempt_id"))
        # Slot a is the attempt numbered a with the smallest attempt_id (copies are identical).
        aggs += [F.min(order).alias(f"id{a}"),
                 F.min_by(F.when(here, F.col("kind")), order).alias(f"k{a}"),
                 F.min_by(F.when(here, F.col("wait_code")), order).alias(f"w{a}"),
                 F.min_by(F.when(here, F.col("header_secs")), order).alias(f"h{a}"),
                 F.min_by(F.when(here & (F.col("kind") == EXCEPTION), F.col("exc_hash")), order).alias(f"c{a}")]
    g = v.groupBy("fetch_id").agg(*aggs)

    slots = range(1, max_attempts + 1)
    decided = F.lit(None).cast("int")
    for a in reversed(slots):
        decided = F.when(F.col(f"k{a}").isin(OK, NOT_FOUND), F.lit(a)).otherwise(decided)
    last_exc = F.lit(None).cast("long")
    last = F.lit(None).cast("int")
    for a in slots:
        last_exc = F.when(F.col(f"k{a}") == EXCEPTION, F.col(f"c{a}")).otherwise(last_exc)
        last = F.when(F.col(f"id{a}").isNotNull(), F.lit(a)).otherwise(last)

    def at(prefix: str, index: Column) -> Column:
        out = F.lit(None)
        for a in slots:
            out = F.when(index == a, F.col(f"{prefix}{a}")).otherwise(out)
        return out

    g = (g.withColumn("decided_attempt", decided)
         .withColumn("decided_id", at("id", F.col("decided_attempt")).cast("long"))
         .withColumn("decided_kind", at("k", F.col("decided_attempt")).cast("int"))
         .withColumn("last_attempt", last)
         .withColumn("last_kind", at("k", F.col("last_attempt")).cast("int"))
         .withColumn("last_wait_code", at("w", F.col("last_attempt")).cast("int"))
         .withColumn("last_header_secs", at("h", F.col("last_attempt")).cast("double"))
         # Fetches without an exception get a key of their own that meets no class, so they
         # stay spread over all tasks of the join below.
         .withColumn("last_exc_hash", F.coalesce(last_exc, F.xxhash64("fetch_id")))
         .withColumn("exhausted", F.col(f"id{max_attempts}").isNotNull()))

    # Exception class names form a small vocabulary: a dictionary from hash to name,
    # one row per class, joined to the fetches by the hash kept in the slots.
    # (Two names sharing a 64-bit hash are not expected among a few dozen classes.)
    # The dictionary may hold extra names, so it is built from plain columns
    # without parsing any body again.
    names = F.coalesce(F.col("error_type"), F.lit("Unknown"))
    classes = (attempts.where(F.col("error_type").isNotNull() | (F.col("http_status") == 200))
               .select(F.xxhash64(names).alias("exc_hash"), names.alias("last_exc_class")).distinct())
    g = g.join(classes, g.last_exc_hash == classes.exc_hash, "left").drop("exc_hash")
    label = failure_label(F.col("last_exc_class"))
    status = (F.when(F.col("decided_kind") == OK, F.lit("OK"))
              .when(F.col("decided_kind") == NOT_FOUND, F.lit("404"))
              .when(F.col("exhausted"), label))
    g = g.withColumn("status", status)
    cols = ["fetch_id", "run_id", "pid", "status", "decided_attempt", "decided_id", "last_attempt",
            "last_kind", "last_wait_code", "last_header_secs", "last_recorded_at"]
    if keep:
        # Every OK attempt answered 200 without an error; the deciding one is picked by attempt_id.
        ok_like = (F.col("http_status") == 200) & F.col("error_type").isNull() & F.col("attempt").between(1, max_attempts)
        answers = _per_fetch_list(attempts.where(ok_like), list(keep))
        g = g.join(answers, "fetch_id", "left").withColumns(
            {c: F.when(F.col("status") == "OK", _pick("_list", F.col("decided_id"), c)) for c in keep})
        cols += keep
    return g.select(*cols)


def fetch_statuses(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS, settled: DataFrame | None = None) -> DataFrame:
    """Every fetch with its status label, 'PENDING' for unfinished ones.

    A caller that has the result of ``settle_fetches`` stored gives it as ``settled``,
    here and in the functions below.
    """
    return (settle_fetches(attempts, max_attempts) if settled is None else settled).select(
        "fetch_id", "run_id", "pid", F.coalesce("status", F.lit(PENDING)).alias("status"))


def resolve_outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS, settled: DataFrame | None = None) -> DataFrame:
    """One final status per finished fetch: OK, 404 or FAIL (<class>)."""
    s = settle_fetches(attempts, max_attempts) if settled is None else settled
    return s.where(F.col("status").isNotNull()).select("fetch_id", "run_id", "pid", "status")


def status_breakdown(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    return (fetch_statuses(attempts, max_attempts)
            .groupBy("run_id", "status").agg(F.count(F.lit(1)).alias("n")))


def route_outcomes(outcomes: DataFrame) -> DataFrame:
    """Destination of each finished fetch: 'products' for OK, 'ledger' otherwise."""
    dest = F.when(F.col("status") == "OK", F.lit("products")).otherwise(F.lit("ledger"))
    return outcomes.select("fetch_id", "pid", "status", dest.alias("destination"))


def extract_products(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS, settled: DataFrame | None = None) -> DataFrame:
    """The six product fields of every OK fetch, from its deciding body.

    ``settled`` must have kept ``ANSWER_COLUMNS``.
    """
    s = settle_fetches(attempts, max_attempts, keep=ANSWER_COLUMNS) if settled is None else settled
    s = s.where(F.col("status") == "OK")
    p = product_struct(parse_json(F.col("body")))
    return s.select("fetch_id", "pid", "run_id", "requested_at", p.alias("p")).select(
        "fetch_id", "pid", "run_id", "requested_at", "p.*")


def wait_interval(a: Column, code: Column, header_secs: Column, base: float = BACKOFF_BASE) -> tuple[Column, Column]:
    """(wait_min, wait_max) in seconds before the attempt after attempt ``a``."""
    power = F.pow(F.lit(base), a.cast("double"))
    wait_min = F.when(code == WAIT_HEADER, header_secs).otherwise(power)
    wait_max = (F.when(code == WAIT_HEADER, header_secs)
                .when(code == WAIT_JITTER, F.pow(F.lit(base), (a + 1).cast("double")))
                .otherwise(power))
    return wait_min, wait_max


def retry_schedule(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS,
                   base: float = BACKOFF_BASE) -> DataFrame:
    """Next attempt and the wait interval of every pending fetch.

    From the highest attempt a: a 429 with a numeric Retry-After waits that
    many whole seconds; a 429 without the header, or an exception, waits
    between base^a and base^(a+1) (jittered); any other answer waits base^a.
    """
    s = settle_fetches(attempts, max_attempts).where(
        F.col("status").isNull() & F.col("last_attempt").isNotNull())
    a = F.col("last_attempt")
    wait_min, wait_max = wait_interval(a, F.col("last_wait_code"), F.col("last_header_secs"), base)
    return s.select("fetch_id", "pid", (a + 1).cast("int").alias("next_attempt"),
                    wait_min.alias("wait_min"), wait_max.alias("wait_max"))
