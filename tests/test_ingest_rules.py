"""Ingestion rules on small rows built here: id lines, payloads, attempts and batches."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from reelhouse.functions.ids import line_id
from reelhouse.ingest.run import store_products
from reelhouse.operators import batches as bops
from reelhouse.operators import outcomes as oops
from reelhouse.operators.ordering import first_in_order, with_sequence
from reelhouse.schemas import ATTEMPT_SCHEMA, BATCH_FILE_SCHEMA, ID_LINE_SCHEMA, LEDGER_SCHEMA
from reelhouse.sources.batch_store import read_batch_store

T0 = dt.datetime(2026, 1, 1)


def id_lines(spark):
    lines = ["10,a", "x", " 007,b", "-3", "10", "12 ,c", "13", "١٢٣", "99999999999999999999", "14\r"]
    return spark.createDataFrame(list(enumerate(lines)), ID_LINE_SCHEMA)


def test_valid_ids_reject_signs_spaces_and_overflow(spark):
    got = [r.pid for r in id_lines(spark).select("line_no", line_id(F.col("line")).alias("pid"))
           .where("pid is not null").orderBy("line_no").collect()]
    assert got == [10, 7, 10, 13, 14]


def test_id_block_offset_counts_lines_limit_counts_ids(spark):
    parsed = id_lines(spark).where("line_no >= 2").select("line_no", line_id(F.col("line")).alias("pid"))
    numbered = with_sequence(parsed.where("pid is not null"), ["line_no"], "n")
    assert [r.pid for r in numbered.where("n <= 2").orderBy("line_no").collect()] == [7, 10]


def test_first_rows_in_order_are_exact(spark):
    keys = [0, 3, 3, 3, 7, 8, 20, 21, 21, 40]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    for limit in (0, 1, 2, 3, 4, 5, 8, 9, 10, 11):
        got = sorted(r.k for r in first_in_order(rows, "k", limit, span=5).collect())
        assert got == keys[:limit], limit


def test_pending_ids_keep_repeats(spark):
    parsed = id_lines(spark).select("line_no", line_id(F.col("line")).alias("pid")).where("pid is not null")
    completed = spark.createDataFrame([(7,)], "pid long")
    got = parsed.join(completed, "pid", "left_anti").orderBy("line_no").collect()
    assert [r.pid for r in got] == [10, 10, 13, 14]


def attempt_rows(spark, fetches):
    """fetches: {fetch_id: [(attempt, status, error, retry_after, body), ...]} in recorded order."""
    rows, aid = [], 0
    for fid, seq in fetches.items():
        for attempt, status, error, retry_after, body in seq:
            aid += 1
            t = T0 + dt.timedelta(seconds=aid)
            rows.append((aid, 1, fid, 100 + fid, attempt, status, error, retry_after, body, t, t))
    return spark.createDataFrame(rows, ATTEMPT_SCHEMA)


OK_BODY = '{"id": 5}'


def test_outcomes_follow_the_attempt_rules(spark):
    fetches = {
        1: [(1, 200, None, None, OK_BODY)],
        2: [(1, 500, None, None, None), (2, 404, None, None, "{}")],
        3: [(1, 429, None, "2.9", None)],
        4: [(a, 500, None, None, None) for a in (1, 2, 3)],
        5: [(a, 429, None, None, None) for a in range(1, 8)] + [(8, 200, None, None, OK_BODY)],
        6: [(1, None, "TimeoutError", None, None)] + [(a, 500, None, None, None) for a in range(2, 8)],
        7: [(1, 200, None, None, "<html>"), (2, 200, None, None, OK_BODY)],
        8: [(a, None, "ClientOSError", None, None) for a in range(1, 7)] + [(7, 503, None, None, None)],
    }
    out = {r.fetch_id: r.status for r in oops.fetch_statuses(attempt_rows(spark, fetches)).collect()}
    assert out == {1: "OK", 2: "404", 3: "PENDING", 4: "PENDING", 5: "FAIL (Unknown)",
                   6: "FAIL (TimeoutError)", 7: "OK", 8: "FAIL (ClientOSError)"}


def test_repeated_attempt_number_uses_smaller_attempt_id(spark):
    fetches = {1: [(1, 500, None, None, None), (1, 200, None, None, OK_BODY)]}
    rows = attempt_rows(spark, fetches)
    copies = rows.unionByName(rows)  # re-delivered copies of the same records
    assert oops.resolve_outcomes(copies).collect() == []
    assert [r.status for r in oops.fetch_statuses(copies).collect()] == ["PENDING"]


def test_retry_schedule_waits(spark):
    fetches = {
        3: [(1, 429, None, "2.9", None)],
        4: [(a, 500, None, None, None) for a in (1, 2, 3)],
        9: [(1, 429, None, None, None)],
        10: [(1, 429, "ValueError", "soon", None), (2, None, "TimeoutError", None, None)],
    }
    out = {r.fetch_id: (r.next_attempt, r.wait_min, r.wait_max)
           for r in oops.retry_schedule(attempt_rows(spark, fetches)).collect()}
    assert out == {3: (2, 2.0, 2.0), 4: (4, 8.0, 8.0), 9: (2, 2.0, 4.0), 10: (3, 4.0, 8.0)}


def test_payload_projection(spark):
    bodies = {
        1: '{"id":1}',
        2: '{"id":2,"description":null,"images":null}',
        3: '{"id":3,"description":"<p>Áo</p>","images":[{"base_url":"a"},{"base_url":""},{},{"base_url":"a"}]}',
        4: '{"id":"4","price":"12","name":7}',
    }
    fetches = {fid: [(1, 200, None, None, b)] for fid, b in bodies.items()}
    out = {r.fetch_id: (r.id, r.description, r.images_url, r.price, r.name)
           for r in oops.extract_products(attempt_rows(spark, fetches)).collect()}
    assert out == {1: (1, "", [], None, None), 2: (2, None, [], None, None),
                   3: (3, "<p>Áo</p>", ["a", "a"], None, None), 4: (None, "", [], None, None)}


def batch_file(name, items, written=T0):
    return (name, written, json.dumps(items, ensure_ascii=False))


def ok_fetches(spark, pids, first_fetch=1):
    fetches = {first_fetch + i: [(1, 200, None, None, json.dumps({"id": p, "name": f"p{p}"}))]
               for i, p in enumerate(pids)}
    rows = attempt_rows(spark, fetches)
    return rows.withColumn("pid", F.col("fetch_id") - first_fetch + F.lit(pids[0]))


def test_batches_top_up_then_continue(spark, scratch):
    empty_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    store = f"{scratch}/store"
    files = spark.createDataFrame([], BATCH_FILE_SCHEMA)
    first = store_products(spark, ok_fetches(spark, [1, 2, 3, 4]), files, empty_ledger, store, batch_size=3)
    assert sorted((r.batch, r.new_items) for r in first.collect()) == [(1, 3), (2, 1)]
    state = read_batch_store(spark, store)
    rp = bops.resume_point(state, 3).first()
    assert (rp.next_batch, rp.fill) == (2, 1)

    second = store_products(spark, ok_fetches(spark, [3, 4, 5, 6, 7], 10), state, empty_ledger, store, batch_size=3)
    assert sorted((r.batch, r.new_items) for r in second.collect()) == [(2, 2), (3, 1)]
    state = read_batch_store(spark, store)
    contents = {r.file_name: [e["id"] for e in json.loads(r.content)] for r in state.collect()}
    assert contents == {"products_001.json": [1, 2, 3], "products_002.json": [4, 5, 6], "products_003.json": [7]}

    third = store_products(spark, ok_fetches(spark, [3, 4, 5, 6, 7], 20), state, empty_ledger, store, batch_size=3)
    assert third.collect() == []


def test_unreadable_last_batch_is_not_reused(spark):
    files = spark.createDataFrame([batch_file("products_001.json", [{"id": 1}]),
                                   ("products_002.json", T0, '[{"id": 2'),
                                   batch_file("products_002 (1).json", [{"id": 3}])], BATCH_FILE_SCHEMA)
    rp = bops.resume_point(files, 3).first()
    assert (rp.next_batch, rp.fill, rp.unreadable) == (3, 0, 1)
    assert sorted(r.pid for r in bops.stored_ids(files).collect()) == [1, 3]


def test_completed_ids_sources(spark):
    files = spark.createDataFrame([batch_file("products_001.json", [{"id": 1}, None, {"name": "x"}, {"id": 2}])],
                                  BATCH_FILE_SCHEMA)
    ledger = spark.createDataFrame([(1, "pid", "status/error"), (2, "2", "404"), (3, " 3", "404"),
                                    (4, "4", "FAIL (TimeoutError)"), (5, "", None)], LEDGER_SCHEMA)
    out = {r.pid: r.source for r in bops.completed_ids(files, ledger).collect()}
    assert out == {1: "stored", 2: "both", 4: "ledger"}


def test_product_table_merge_updates_inserts_and_is_idempotent(spark, scratch):
    from reelhouse.operators import catalog_table as ptable

    table = f"{scratch}/products"
    files = spark.createDataFrame([batch_file("products_001.json", [{"id": 1, "name": "old"}, {"id": 2, "name": "b"}]),
                                   batch_file("products_002.json", [{"id": 1, "name": "newer stored"}])],
                                  BATCH_FILE_SCHEMA)
    stored = ptable.stored_candidates(bops.stored_items(files))
    first = ptable.merge_products(spark, table, stored)
    assert {r.id: (r.name, r.source) for r in first.collect()} == {1: ("newer stored", "stored"), 2: ("b", "stored")}

    fetched = attempt_rows(spark, {7: [(1, 200, None, None, '{"id": 2, "name": "fetched"}')],
                                   8: [(1, 200, None, None, '{"id": 3, "name": "c"}')]})
    fresh = ptable.new_candidates(oops.extract_products(fetched))
    second = ptable.merge_products(spark, table, fresh)
    expected = {1: ("newer stored", "stored"), 2: ("fetched", "new"), 3: ("c", "new")}
    assert {r.id: (r.name, r.source) for r in second.collect()} == expected
    again = ptable.merge_products(spark, table, fresh.unionByName(stored))
    assert {r.id: (r.name, r.source) for r in again.collect()} == expected


def test_product_table_rewrites_only_parts_that_change(spark, scratch):
    import os

    from reelhouse.operators import catalog_table as ptable

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/products") for f in names if f.endswith(".parquet")}

    items = [{"id": i, "name": f"item {i}"} for i in range(200)]
    stored = ptable.stored_candidates(bops.stored_items(
        spark.createDataFrame([batch_file("products_001.json", items)], BATCH_FILE_SCHEMA)))
    ptable.merge_products(spark, f"{scratch}/products", stored)
    before = files()
    assert ptable.merge_products(spark, f"{scratch}/products", stored).count() == 200
    assert files() == before
    newer = ptable.stored_candidates(bops.stored_items(
        spark.createDataFrame([batch_file("products_002.json", [{"id": 7, "name": "new name"}])], BATCH_FILE_SCHEMA)))
    merged = {r.id: r.name for r in ptable.merge_products(spark, f"{scratch}/products", newer).collect()}
    assert len(merged) == 200 and merged[7] == "new name" and merged[8] == "item 8"
    assert len(files() - before) == 1


def test_a_body_must_be_exactly_one_object(spark):
    # Made-up response bodies.
    bodies = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1,"a":2}': True, '{"a":1} x': False, '{"a":1},{"b":2}': False,
              "[]": False, "": False, '{"a":': False, "null": False}
    attempts = attempt_rows(spark, {i: [(1, 200, None, None, b)] for i, b in enumerate(bodies)})
    got = {r.fetch_id: r.status for r in oops.fetch_statuses(attempts).collect()}
    assert [got[i] == "OK" for i in range(len(bodies))] == list(bodies.values())


def test_an_amount_out_of_range_is_an_error(spark):
    import pytest

    from reelhouse.functions.numbers import parse_exact

    with pytest.raises(Exception, match="amount out of range"):
        spark.createDataFrame([("1e30",)], "c string").select(parse_exact("c")).collect()
