"""Distributed product lookup: one GET per queued fetch attempt, as a Spark job.

Requests are spread over a fixed number of tasks; each task runs a small
thread pool, so the total number of requests in flight is at most
``concurrency`` whatever the cluster size. Each request becomes one attempt
row: HTTP status, ``Retry-After`` header and body, or the exception class
when the request raised. A request waits until its ``not_before`` time, so
Retry-After and backoff waits are honoured.

The transport is supplied by the caller as a factory, called once per task,
returning a function ``(url, row) -> Response``; it raises on transport
errors. ``row`` holds the request's columns, so a transport may use extra
columns that the caller joined to the requests.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import DEFAULT_URL_TEMPLATE, request_url

# Columns of the rows a fetch round returns, before attempt_id is added.
ROUND_SCHEMA = ("run_id long, fetch_id long, pid long, attempt int, http_status int, error_type string, "
                "retry_after string, body string, requested_at timestamp_ntz, recorded_at timestamp_ntz")

# Requests each task keeps in flight.
THREADS_PER_TASK = 10


@dataclass
class Response:
    status: int
    body: str | None = None
    headers: dict[str, str] = field(default_factory=dict)


Transport = Callable[[str, dict], Response]


def urllib_transport(timeout: float = 10.0, user_agent: str = "reelhouse/1") -> Callable[[], Transport]:
    """Factory of a standard-library HTTP transport."""
    def factory() -> Transport:
        def get(url: str, row: dict) -> Response:
            req = urllib.request.Request(url, headers={"User-Agent": user_agent, "Accept": "application/json"})
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return Response(resp.status, resp.read().decode("utf-8", "replace"), dict(resp.headers))
            except urllib.error.HTTPError as err:
                return Response(err.code, err.read().decode("utf-8", "replace"), dict(err.headers or {}))
        return get
    return factory


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _one(get: Transport, row: dict) -> dict:
    not_before = row.get("not_before")
    if not_before is not None and not pd.isna(not_before):
        delay = (pd.Timestamp(not_before).to_pydatetime() - _now()).total_seconds()
        if delay > 0:
            time.sleep(delay)
    started = _now()
    out = {"http_status": None, "error_type": None, "retry_after": None, "body": None}
    try:
        resp = get(row["url"], row)
        headers = {k.lower(): v for k, v in (resp.headers or {}).items()}
        out.update(http_status=int(resp.status), body=resp.body, retry_after=headers.get("retry-after"))
    except Exception as exc:  # every failure becomes a recorded attempt
        out["error_type"] = type(exc).__name__
    out.update(run_id=row["run_id"], fetch_id=row["fetch_id"], pid=row["pid"], attempt=row["attempt"],
               requested_at=started, recorded_at=_now())
    return out


def _all(get: Transport, rows: list[dict], pool: ThreadPoolExecutor, threads: int) -> list[dict]:
    """The attempts of all rows, in order; each thread takes the next row as soon as it is free."""
    out: list[dict] = [{}] * len(rows)
    places = iter(range(len(rows)))

    def work() -> None:
        for i in places:
            out[i] = _one(get, rows[i])

    for done in [pool.submit(work) for _ in range(threads)]:
        done.result()
    return out


def _fetcher(factory: Callable[[], Transport], threads: int):
    cols = ["run_id", "fetch_id", "pid", "attempt", "http_status", "error_type", "retry_after", "body",
            "requested_at", "recorded_at"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = factory()
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                frame = pd.DataFrame(_all(get, pdf.to_dict("records"), pool, threads), columns=cols)
                yield frame.astype({"http_status": "Int32", "attempt": "int32"})
    return run


def fetch_round(requests: DataFrame, transport: Callable[[], Transport],
                url_template: str = DEFAULT_URL_TEMPLATE, concurrency: int = 50,
                threads_per_task: int = THREADS_PER_TASK) -> DataFrame:
    """One attempt per request row ``(run_id, fetch_id, pid, attempt[, not_before, ...])``.

    Returns attempt rows with a deterministic ``attempt_id`` (a hash of
    fetch_id and attempt), so a retried task's duplicates collapse.
    """
    tasks = max(1, concurrency // threads_per_task)
    threads = max(1, min(threads_per_task, concurrency))
    with_url = requests.withColumn("url", request_url(F.col("pid"), url_template))
    fetched = with_url.repartition(tasks).mapInPandas(_fetcher(transport, threads), ROUND_SCHEMA)
    return fetched.select(F.xxhash64("fetch_id", "attempt").alias("attempt_id"), "*")
