"""Streams resume from their checkpoints; fetch rounds and runs are replay-safe.

The transport here is an in-process function; its answers are made up for
the test and no network is used.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelhouse.ingest.fetch import Response, fetch_round
from reelhouse.ingest.run import read_attempts, run_crawl, settle_in_rounds, state_before
from reelhouse.operators import outcomes as oops
from reelhouse.schemas import ATTEMPT_SCHEMA, BATCH_FILE_SCHEMA, FILM_SCHEMA, ID_LINE_SCHEMA, LEDGER_SCHEMA
from reelhouse.sources.batch_store import read_batch_store, read_ledger
from reelhouse.streaming import jobs as sj

T0 = dt.datetime(2026, 3, 1)


def attempt(aid, fetch_id, n, status, body=None, error=None, run_id=1):
    t = T0 + dt.timedelta(seconds=aid)
    return (aid, run_id, fetch_id, 500 + fetch_id, n, status, error, None, body, t, t)


def write_files(spark, folder, chunks, start=0):
    for i, rows in enumerate(chunks, start):
        spark.createDataFrame(rows, ATTEMPT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_attempt_stream_stores_each_attempt_once_across_restarts(spark, scratch):
    src, table, ck = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ck"
    a = [attempt(1, 1, 1, 500), attempt(2, 1, 2, 200, '{"id": 1}')]
    b = [attempt(2, 1, 2, 200, '{"id": 1}'), attempt(3, 2, 1, 404, "{}")]   # attempt 2 re-delivered
    c = [attempt(4, 3, 1, 200, '{"id": 3}'), attempt(1, 1, 1, 500)]          # attempt 1 re-delivered late
    write_files(spark, src, [a, b])
    stream = sj.read_stream(spark, src + "/*", ATTEMPT_SCHEMA, max_files_per_trigger=1)
    sj.ingest_attempts(stream, table, ck).awaitTermination()
    assert sorted(r.attempt_id for r in sj.read_attempt_table(spark, table).collect()) == [1, 2, 3]
    write_files(spark, src, [c], start=2)
    stream = sj.read_stream(spark, src + "/*", ATTEMPT_SCHEMA, max_files_per_trigger=1)
    sj.ingest_attempts(stream, table, ck).awaitTermination()
    assert sorted(r.attempt_id for r in sj.read_attempt_table(spark, table).collect()) == [1, 2, 3, 4]


def test_outcome_counts_follow_late_attempts(spark, scratch):
    src, ck = f"{scratch}/src", f"{scratch}/ck"
    write_files(spark, src, [[attempt(1, 1, 1, 500)], [attempt(2, 1, 2, 200, '{"id": 1}'), attempt(3, 2, 1, 404)]])
    stream = sj.read_stream(spark, src + "/*", ATTEMPT_SCHEMA, max_files_per_trigger=1)
    sj.maintain_outcome_counts(stream, f"{scratch}/counts", ck).awaitTermination()
    counts = {(r.run_id, r.status): r.n for r in sj.read_outcome_counts(spark, f"{scratch}/counts").collect()}
    assert counts == {(1, "OK"): 1, (1, "404"): 1}


def test_genre_stream_counts_whole_table_after_restart(spark, scratch):
    src, ck, out = f"{scratch}/films", f"{scratch}/ck", f"{scratch}/counts"
    base = [None] * 20

    def film(fid, genres):
        row = [fid] + base[:]
        row[13] = genres
        return tuple(row)

    spark.createDataFrame([film(1, "Drama|Comedy"), film(2, "Drama ")], FILM_SCHEMA).write.parquet(f"{src}/a")
    sj.maintain_genre_counts(sj.read_stream(spark, src + "/*", FILM_SCHEMA), out, ck).awaitTermination()
    spark.createDataFrame([film(3, "Drama"), film(3, "Drama")], FILM_SCHEMA).write.parquet(f"{src}/b")
    sj.maintain_genre_counts(sj.read_stream(spark, src + "/*", FILM_SCHEMA), out, ck).awaitTermination()
    got = {r.genre: r.n for r in sj.read_genre_counts(spark, out).collect()}
    assert got == {"Drama": 3, "Comedy": 1, "Drama ": 1}


def fake_transport():
    """Made-up answers: ids divisible by 3 are missing, ids ending in 1 time out once, 7 is always throttled."""
    def factory():
        class TimeoutError_(Exception):
            pass
        TimeoutError_.__name__ = "TimeoutError"

        def get(url, row):
            pid = int(url.rsplit("/", 1)[1])
            if pid == 7:
                return Response(429, None, {"Retry-After": "0"})
            if pid % 3 == 0:
                return Response(404, "{}")
            if pid % 10 == 1 and row["attempt"] == 1:
                raise TimeoutError_("slow")
            return Response(200, json.dumps({"id": pid, "name": f"item {pid}", "price": pid * 1000}))
        return get
    return factory


def test_fetch_round_records_status_and_exception(spark):
    req = spark.createDataFrame([(1, 10 + p, p, 1) for p in (1, 2, 3)], "run_id long, fetch_id long, pid long, attempt int")
    got = {r.pid: (r.http_status, r.error_type) for r in fetch_round(req, fake_transport(), concurrency=4).collect()}
    assert got == {1: (None, "TimeoutError"), 2: (200, None), 3: (404, None)}


def test_rounds_settle_every_fetch(spark, scratch):
    fetches = spark.createDataFrame([(1, 100 + p, p) for p in (1, 2, 3, 7)], "run_id long, fetch_id long, pid long")
    attempts = settle_in_rounds(fetches, fake_transport(), f"{scratch}/attempts", wait_scale=0.0)
    status = {r.pid: r.status for r in oops.fetch_statuses(attempts).collect()}
    assert status == {1: "OK", 2: "OK", 3: "404", 7: "FAIL (Unknown)"}
    assert attempts.where("pid = 7").count() == 7


def test_crawl_run_replay_gives_the_same_tables(spark, scratch):
    lines = spark.createDataFrame([(i, f"{p},slug") for i, p in enumerate([1, 2, 3, 4, 4, 5, 6, 11])], ID_LINE_SCHEMA)
    files = spark.createDataFrame([], BATCH_FILE_SCHEMA)
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    out = f"{scratch}/crawl"
    first = run_crawl(spark, lines, files, ledger, fake_transport(), out, 1, batch_size=3, wait_scale=0.0).collect()
    snapshot = (sorted(tuple(r) for r in read_batch_store(spark, f"{out}/store", "run_id").select("file_name", "content").collect()),
                sorted(tuple(r) for r in read_ledger(spark, f"{out}/ledger").collect()),
                read_attempts(spark, f"{out}/attempts").count())
    again = run_crawl(spark, lines, files, ledger, fake_transport(), out, 1, batch_size=3, wait_scale=0.0).collect()
    replay = (sorted(tuple(r) for r in read_batch_store(spark, f"{out}/store", "run_id").select("file_name", "content").collect()),
              sorted(tuple(r) for r in read_ledger(spark, f"{out}/ledger").collect()),
              read_attempts(spark, f"{out}/attempts").count())
    assert snapshot == replay
    assert [(r.to_process, r.ok, r.not_found) for r in first] == [(7, 5, 2)]
    assert [(r.ok, r.not_found) for r in again] == [(5, 2)]
    stored = sorted(e["id"] for f, c in snapshot[0] for e in json.loads(c))
    assert stored == [1, 2, 4, 5, 11]
    # A later run starts from everything the first run finished.
    files2, ledger2 = state_before(spark, files, ledger, out, 2)
    second = run_crawl(spark, lines, files2, ledger2, fake_transport(), out, 2, batch_size=3, wait_scale=0.0)
    assert [(r.completed_on_start, r.to_process) for r in second.collect()] == [(7, 0)]


def test_block_stream_crawls_each_block_once_across_restarts(spark, scratch):
    from reelhouse.streaming.ingest_stream import ingest_blocks
    from reelhouse.streaming.jobs import read_stream

    src, out, ck = f"{scratch}/ids", f"{scratch}/crawl", f"{scratch}/ck"
    files = spark.createDataFrame([], BATCH_FILE_SCHEMA)
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    first = [(0, "1,a"), (1, "2,b"), (2, "3,c"), (3, "2,b")]
    second = [(4, "4,d"), (5, "3,c"), (6, "5,e"), (7, "6,f")]
    spark.createDataFrame(first, ID_LINE_SCHEMA).coalesce(1).write.parquet(f"{src}/block0")

    def run_stream():
        stream = read_stream(spark, src + "/*", ID_LINE_SCHEMA, max_files_per_trigger=1)
        ingest_blocks(stream, files, ledger, fake_transport(), out, ck, wait_scale=0.0).awaitTermination()

    run_stream()
    spark.createDataFrame(second, ID_LINE_SCHEMA).coalesce(1).write.parquet(f"{src}/block1")
    run_stream()
    run_stream()  # nothing new: a restart adds nothing
    store = read_batch_store(spark, f"{out}/store", "run_id")
    stored = sorted(e["id"] for r in store.collect() for e in json.loads(r.content))
    assert stored == [1, 2, 4, 5]
    failed = sorted((r.pid, r.status) for r in read_ledger(spark, f"{out}/ledger").where("pid <> 'pid'").collect())
    assert failed == [("3", "404"), ("6", "404")]
    stats = sorted((r.run_id, r.to_process) for r in spark.read.parquet(f"{out}/run_stats").collect())
    assert stats == [(1, 3), (2, 3)]


def test_id_file_is_crawled_in_blocks_and_resumed(spark, scratch):
    from reelhouse.ingest.run import crawl_id_file

    os.makedirs(scratch, exist_ok=True)
    path, out = f"{scratch}/ids.csv", f"{scratch}/crawl"
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,slug\n1,a\nbad,x\n2,b\n3,c\n2,b\n4,d\n")
    files, ledger = spark.createDataFrame([], BATCH_FILE_SCHEMA), spark.createDataFrame([], LEDGER_SCHEMA)

    def crawl():
        stats = crawl_id_file(spark, path, files, ledger, fake_transport(), out, block_size=2, wait_scale=0.0)
        return sorted((r.run_id, r.completed_on_start, r.to_process) for r in stats.collect())

    assert crawl() == [(1, 0, 2), (2, 2, 1), (3, 3, 1)]
    assert crawl() == [(1, 0, 2), (2, 2, 1), (3, 3, 1)]  # finished blocks are not crawled again
    stored = sorted(e["id"] for r in read_batch_store(spark, f"{out}/store", "run_id").collect() for e in json.loads(r.content))
    assert stored == [1, 2, 4]


@pytest.mark.parametrize("block_size", [2, 100])
def test_block_size_changes_no_status(spark, scratch, block_size):
    from reelhouse.ingest.run import crawl_id_file, crawled_ids

    os.makedirs(scratch, exist_ok=True)
    path, out = f"{scratch}/ids.csv", f"{scratch}/crawl"
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,slug\n1,a\n9,z\n3,c\n9,z\n2,b\n8,y\n1,a\n5,e\n")
    # Product 8 is stored in the open batch; nothing is known about 9, which is therefore never sent.
    files = spark.createDataFrame([("products_001.json", None, '[{"id": 8}]')], BATCH_FILE_SCHEMA)
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    known = spark.range(1, 9).select(F.col("id").alias("pid"), F.explode(F.sequence(F.lit(1), F.lit(7))).alias("attempt"))
    crawl_id_file(spark, path, files, ledger, fake_transport(), out, block_size=block_size, batch_size=2, side=known, wait_scale=0.0)
    got = {r.pid: (r.block, r.status, r.batch) for r in crawled_ids(spark, path, files, ledger, out, block_size).collect()}
    blocks = {1: 1, 9: 1, 3: 2, 2: 3, 5: 4} if block_size == 2 else dict.fromkeys([1, 9, 3, 2, 5], 1)
    assert {p: b for p, (b, _, _) in got.items()} == blocks
    assert {p: (s, b) for p, (_, s, b) in got.items()} == {
        1: ("OK", 1), 9: ("PENDING", None), 3: ("404", None), 2: ("OK", 2), 5: ("OK", 2)}


def test_blocks_and_rounds_read_the_known_answers_once(spark, scratch):
    from reelhouse.ingest.run import crawl_id_file

    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/ids.csv", "w", encoding="utf-8") as f:
        f.write("id,slug\n1,a\n7,g\n2,b\n")  # made-up ids; 7 needs every round
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    known = spark.range(1, 9).select(F.col("id").alias("pid"), F.explode(F.sequence(F.lit(1), F.lit(7))).alias("attempt"))
    files, ledger = spark.createDataFrame([], BATCH_FILE_SCHEMA), spark.createDataFrame([], LEDGER_SCHEMA)
    stats = crawl_id_file(spark, f"{scratch}/ids.csv", files, ledger, fake_transport(), f"{scratch}/crawl", block_size=1,
                          side=known.mapInPandas(counted, known.schema), wait_scale=0.0)
    assert sorted((r.run_id, r.completed_on_start, r.ok, r.fail) for r in stats.collect()) == [
        (1, 0, 1, 0), (2, 1, 0, 1), (3, 2, 1, 0)]
    assert read.value == 8 * 7


def test_blocks_without_any_product_keep_their_statistics(spark, scratch):
    from reelhouse.ingest.run import crawl_id_file

    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/ids.csv", "w", encoding="utf-8") as f:
        f.write("id,slug\n3,c\n1,a\n2,b\n")  # the made-up service has no product 3
    files, ledger = spark.createDataFrame([], BATCH_FILE_SCHEMA), spark.createDataFrame([], LEDGER_SCHEMA)
    stats = crawl_id_file(spark, f"{scratch}/ids.csv", files, ledger, fake_transport(), f"{scratch}/crawl", block_size=1,
                          wait_scale=0.0)
    assert sorted((r.run_id, r.ok, r.not_found + r.fail) for r in stats.collect()) == [(1, 0, 1), (2, 1, 0), (3, 1, 0)]


def test_incremental_outcome_counts_follow_late_attempts_across_restarts(spark, scratch):
    src, ck, counts = (f"{scratch}/{n}" for n in ("src", "ck", "counts"))
    write_files(spark, src, [[attempt(1, 1, 1, 500), attempt(3, 2, 1, 404), attempt(3, 2, 1, 404)]])

    def run_stream():
        stream = sj.read_stream(spark, src + "/*", ATTEMPT_SCHEMA, max_files_per_trigger=1)
        sj.maintain_outcome_counts(stream, counts, ck).awaitTermination()
        return {(r.run_id, r.status): r.n for r in sj.read_outcome_counts(spark, counts).collect()}

    assert run_stream() == {(1, "PENDING"): 1, (1, "404"): 1}
    # Fetch 1 succeeds later; fetch 3 fails seven times; a copy of attempt 3 arrives again.
    late = [attempt(2, 1, 2, 200, '{"id": 1}'), attempt(3, 2, 1, 404)]
    late += [attempt(10 + a, 3, a, None, error="TimeoutError") for a in range(1, 8)]
    write_files(spark, src, [late], start=1)
    assert run_stream() == {(1, "OK"): 1, (1, "404"): 1, (1, "FAIL (TimeoutError)"): 1}
    assert run_stream() == {(1, "OK"): 1, (1, "404"): 1, (1, "FAIL (TimeoutError)"): 1}


def test_a_micro_batch_counts_only_the_fetches_it_touches(spark, scratch):
    src, ck, counts = (f"{scratch}/{n}" for n in ("src", "ck", "counts"))
    first = [attempt(i, i, 1, 500) for i in range(1, 51)]
    write_files(spark, src, [first, [attempt(60, 7, 2, 200, '{"id": 1}'), attempt(9, 9, 1, 500)]])

    def run_stream():
        stream = sj.read_stream(spark, src + "/*", ATTEMPT_SCHEMA, max_files_per_trigger=1)
        sj.maintain_outcome_counts(stream, counts, ck).awaitTermination()
        rows = spark.read.parquet(counts).orderBy(sj.BATCH_COL, "n").collect()
        return [(r[sj.BATCH_COL], r.status, r.n) for r in rows]

    expected = [(0, "PENDING", 50), (1, "PENDING", -1), (1, "OK", 1)]
    assert run_stream() == expected
    # Made-up crash: the last micro-batch has written its changes, but isn't marked as done.
    shutil.copytree(ck, f"{ck}-stopped", ignore=lambda folder, names: [
        n for n in names if folder.endswith("commits") and n in ("1", ".1.crc")])
    ck = f"{ck}-stopped"
    assert run_stream() == expected
    write_files(spark, src, [[attempt(70, 8, 2, 404)]], start=2)
    assert run_stream() == [*expected, (2, "PENDING", -1), (2, "404", 1)]


def test_stream_reads_a_table_stored_as_file_or_folder(spark, scratch):
    rows = [attempt(i, i, 1, 404) for i in range(6)]
    spark.createDataFrame(rows, ATTEMPT_SCHEMA).repartition(3).write.parquet(f"{scratch}/folder/fetch_attempts.parquet")
    spark.createDataFrame(rows, ATTEMPT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/one")
    os.makedirs(f"{scratch}/file")
    part = next(f for f in os.listdir(f"{scratch}/one") if f.endswith(".parquet"))
    shutil.copy(f"{scratch}/one/{part}", f"{scratch}/file/fetch_attempts.parquet")
    for kind in ("folder", "file"):
        stream = sj.table_stream(spark, f"{scratch}/{kind}", "fetch_attempts", ATTEMPT_SCHEMA)
        sj.ingest_attempts(stream, f"{scratch}/{kind}-out", f"{scratch}/{kind}-ck").awaitTermination()
        assert sj.read_attempt_table(spark, f"{scratch}/{kind}-out").count() == 6


def test_run_stopped_after_a_round_keeps_its_answers(spark, scratch):
    out = f"{scratch}/attempts"
    fetches = spark.createDataFrame([(1, 100 + p, p) for p in (1, 2, 3, 4)], "run_id long, fetch_id long, pid long")

    answers = fake_transport()

    def stopping():
        """Made-up failure: the job dies when a second attempt is asked for."""
        answer = answers()

        def get(url, row):
            if row["attempt"] > 1:
                raise SystemExit("stopped")
            return answer(url, row)
        return get

    try:
        settle_in_rounds(fetches, stopping, out, wait_scale=0.0)
    except Exception:
        pass
    before = {tuple(r) for r in read_attempts(spark, out).select("fetch_id", "attempt", "recorded_at").collect()}
    assert len(before) == 4
    attempts = settle_in_rounds(fetches, fake_transport(), out, wait_scale=0.0)
    after = {tuple(r) for r in attempts.select("fetch_id", "attempt", "recorded_at").collect()}
    assert before <= after and len(after) == 5  # only id 1, which timed out, is fetched again
