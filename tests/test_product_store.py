"""Price periods and the compacted product store against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import os

from reelhouse.operators import price_history
from reelhouse.operators.outcomes import extract_products
from reelhouse.plans import ingest_jobs
from reelhouse.schemas import ATTEMPT_SCHEMA, BATCH_FILE_SCHEMA
from reelhouse.sources.batch_store import read_batch_store


def day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def stored(spark, files):
    """Batch files made up for a test, from (name, day written, items or text)."""
    return spark.createDataFrame([(name, day(at), items if isinstance(items, str) else json.dumps(items))
                                  for name, at, items in files], BATCH_FILE_SCHEMA)


def plain_periods(observations):
    out = []
    for i, (pid, seen_at, price) in enumerate(sorted(observations)):
        if i and out[-1][0] == pid and out[-1][3] == price:
            out[-1][4] += 1
            continue
        if i and out[-1][0] == pid:
            out[-1][2] = seen_at
        out.append([pid, seen_at, None, price, 1])
    return sorted(map(tuple, out))


def test_a_price_that_returns_starts_a_new_period(spark):
    seen = [(1, day(i), p) for i, p in enumerate([5.0, 5.0, 7.0, 5.0, 5.0])] + [(2, day(3), 5.0), (3, day(0), 1.0)]
    rows = price_history.price_periods(spark.createDataFrame(seen, "id long, seen_at timestamp_ntz, price double"))
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == plain_periods(seen)
    assert [r[4] for r in plain_periods(seen)] == [2, 1, 2, 1, 1]


def test_one_observation_counts_at_one_time(spark):
    files = stored(spark, [("products_001.json", 0, [{"id": 1, "price": 1}, {"id": 1, "price": 2}, {"id": 2, "price": 3}, {"id": 3}]),
                           ("products_002.json", 0, [{"id": 2, "price": 4}, {"price": 5}, None])])
    answers = [(1, 1, 10, 7, 1, 200, None, None, '{"id": 1, "price": 8}', day(0), day(1)),
               (2, 1, 11, 7, 1, 200, None, None, '{"id": 1, "price": 9}', day(0), day(1))]
    got = price_history.price_observations(files, spark.createDataFrame(answers, ATTEMPT_SCHEMA)).collect()
    assert {(r.id, r.price) for r in got} == {(1, 9.0), (2, 4.0)} and len(got) == 2


def test_price_history_of_all_crawls(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    best = {}
    for r in ingest_jobs.bops.stored_items(ingest_jobs._t(spark, folder, "batch_files")).collect():
        if r.id is not None and r.price is not None:
            key, rank = (r.id, r.written_at), (0, r.file_name, r.position)
            best[key] = max(best.get(key, (rank, 0)), (rank, r.price))
    for r in extract_products(ingest_jobs._t(spark, folder, "fetch_attempts")).collect():
        if r.id is not None and r.price is not None:
            key, rank = (r.id, r.requested_at), (1, r.fetch_id)
            best[key] = max(best.get(key, (rank, 0)), (rank, r.price))
    expected = plain_periods([(*key, price) for key, (_, price) in best.items()])
    got = ingest_jobs.product_price_history(spark, folder).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected


def test_store_is_compacted_with_reasons_and_only_once(spark, scratch):
    files = stored(spark, [
        ("products_001.json", 0, [{"id": 1, "name": "old", "price": 1.5}, None, {"id": 2, "images_url": ["u", None]}, {"name": "x"}]),
        ("products_002.json", 1, [{"id": 1, "name": "a"}, {"id": 1, "name": "new", "description": None}, {"id": 4}, 5]),
        ("products_002 (1).json", 2, [{"id": 4, "name": "copy"}, {"id": 5}, {"id": "6"}]),
        ("products_003.json", 3, '[{"id": 7')])
    first, second = (os.path.join(scratch, x) for x in ("first", "second"))
    got = ingest_jobs.compact_store(spark, files, first, batch_size=3).collect()
    assert {r.id: r.name for r in got} == {1: "new", 2: None, 4: None, 5: None} and len(got) == 4
    assert {r.id: r.images_url for r in got}[2] == ["u", None]
    assert sorted((r.batch, r.position) for r in got) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    dropped = {(r.file_name, r.position): r.reason for r in spark.read.parquet(f"{first}/dropped").collect()}
    assert dropped == {("products_001.json", 1): "repeated", ("products_001.json", 2): "null item",
                       ("products_001.json", 4): "no integer id", ("products_002.json", 1): "repeated",
                       ("products_002.json", 4): "no integer id", ("products_002 (1).json", 1): "repeated",
                       ("products_002 (1).json", 3): "no integer id"}
    assert [r.file_name for r in spark.read.parquet(f"{first}/unreadable").collect()] == ["products_003.json"]
    again = ingest_jobs.compact_store(spark, read_batch_store(spark, f"{first}/store"), second, batch_size=3)
    assert sorted(again.collect()) == sorted(got) and spark.read.parquet(f"{second}/dropped").isEmpty()


def test_stored_products_survive_compaction(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    items = [r for r in ingest_jobs.stored_products_scan(spark, folder).collect() if r.id is not None]
    best = {}
    for r in sorted(items, key=lambda r: (-1 if r.batch is None else r.batch, r.file_name, r.position)):
        best[r.id] = tuple(r)[3:]
    got = ingest_jobs.compact_product_store(spark, folder).collect()
    assert {r.id: tuple(r)[:6] for r in got} == best and len(got) == len(best)
