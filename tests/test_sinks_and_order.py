"""Sinks round-trip exactly, ledger and store writes keep other data, numbering is exact."""

from __future__ import annotations

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.ordering import with_sequence
from reelhouse.schemas import FILM_COLUMNS, FILM_SCHEMA
from reelhouse.sources.batch_store import (
    append_ledger, read_batch_store, read_ledger, write_batches, write_ledger_rows,
)
from reelhouse.sources.catalog_csv import read_csv, write_csv


def tricky_rows(spark):
    awkward = [
        'comma, inside', 'double "quotes"', "tab\there", "line\nbreak", "crlf\r\nbreak", "  padded  ",
        "", None, "Ünïcödé 東京", "\\backslash\\", '"', "trailing quote\"",
    ]
    rows = []
    for i, text in enumerate(awkward):
        values = [i] + [text] * (len(FILM_COLUMNS) - 1)
        rows.append(tuple(values))
    rows.append(rows[0])  # a repeated row stays repeated
    return spark.createDataFrame(rows, FILM_SCHEMA)


def as_multiset(df):
    from collections import Counter
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_csv_and_tsv_round_trip_every_value(spark, scratch):
    df = tricky_rows(spark)
    for sep in [",", "\t"]:
        path = f"{scratch}/out{ord(sep)}"
        write_csv(df, path, sep)
        assert as_multiset(read_csv(spark, path, FILM_SCHEMA, sep)) == as_multiset(df)


def test_ledger_header_only_in_empty_ledger(spark, scratch):
    ledger = f"{scratch}/ledger"
    none = spark.createDataFrame([], "pid long, status string")
    assert append_ledger(none, ledger) is False
    append_ledger(spark.createDataFrame([(1, "404")], "pid long, status string").coalesce(1), ledger)
    append_ledger(spark.createDataFrame([(2, "FAIL (TimeoutError)")], "pid long, status string").coalesce(1), ledger)
    lines = sorted(tuple(r) for r in read_ledger(spark, ledger).collect())
    assert lines == [("1", "404"), ("2", "FAIL (TimeoutError)"), ("pid", "status/error")]


def test_ledger_parts_replace_on_replay(spark, scratch):
    ledger = f"{scratch}/ledger"
    rows = spark.createDataFrame([(1, "404", 1), (2, "404", 2)], "pid long, status string, run_id long")
    write_ledger_rows(rows, ledger, "run_id")
    write_ledger_rows(rows.where("run_id = 2"), ledger, "run_id")
    got = [r.pid for r in read_ledger(spark, ledger).where("pid <> 'pid'").collect()]
    assert sorted(got) == ["1", "2"]
    assert [r.pid for r in read_ledger(spark, ledger, "run_id", before=2).where("pid <> 'pid'").collect()] == ["1"]


def test_batch_store_replaces_only_touched_files(spark, scratch):
    store = f"{scratch}/store"
    write_batches(spark.createDataFrame([("products_001.json", "[1]"), ("products_002.json", "[2]")],
                                        "file_name string, content string"), store)
    write_batches(spark.createDataFrame([("products_002.json", "[2,3]"), ("products_003.json", "[4]")],
                                        "file_name string, content string"), store)
    got = {r.file_name: r.content for r in read_batch_store(spark, store).collect()}
    assert got == {"products_001.json": "[1]", "products_002.json": "[2,3]", "products_003.json": "[4]"}


def test_sequence_matches_brute_force_for_any_partitioning(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, id int")
    order = [F.col("k").desc(), F.col("s").asc_nulls_first(), F.col("id")]
    expected = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    for parts in [1, 3, 8, 17]:
        got = {r.id: r.seq for r in with_sequence(df.repartition(5), order, "seq", parts).collect()}
        assert got == expected


def test_sequence_of_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert with_sequence(df, ["k"], "seq").collect() == []


def test_sorted_csv_part_files_follow_positions(spark, data_root, scratch):
    import csv
    import glob
    import io

    from reelhouse.plans.catalog_jobs import movies_by_release_date

    data_dir = os.path.join(data_root, "sf0.01")
    result = movies_by_release_date(spark, data_dir, out_dir=scratch)
    expected = [r.film_id for r in result.orderBy("position").select("film_id").collect()]
    seen = []
    for path in sorted(glob.glob(f"{scratch}/csv/part-*.csv")):
        with open(path, newline="", encoding="utf-8") as fh:
            rows = list(csv.reader(io.StringIO(fh.read())))
        seen += [int(r[0]) for r in rows[1:]]
    assert seen == expected


def test_line_numbers_go_on_over_splits_and_files(spark, scratch):
    from reelhouse.sources.text_lines import line_scan

    os.makedirs(scratch, exist_ok=True)
    for name in ("a", "b"):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write("".join(f"{name}{i}\n" for i in range(300)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        for header in (True, False):
            got = [tuple(r) for r in line_scan(spark, scratch, header).orderBy("line_no").collect()]
            assert got == list(enumerate(f"{name}{i}" for name in ("a", "b") for i in range(int(header), 300)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_scan_numbers_lines_in_file_order(spark, scratch):
    from reelhouse.sources.text_lines import id_scan, line_scan

    path = f"{scratch}/ids.csv"
    lines = ["id,name"] + [f"{i},n{i}" for i in range(1, 2001)] + ["x", " 007,b", "12 ,c"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = line_scan(spark, path).orderBy("line_no").collect()
    assert [r.line for r in got] == lines[1:]
    assert [r.line_no for r in got] == list(range(len(lines) - 1))
    ids = id_scan(spark, path).orderBy("line_no").collect()
    assert [r.pid for r in ids][-3:] == [1999, 2000, 7]
    assert line_scan(spark, f"{scratch}/missing.csv").collect() == []


def test_positional_project_and_positive_filter(spark):
    from reelhouse.operators.catalog import filter_positive, positional_project

    df = spark.createDataFrame([("a", "1.5e3", "0"), ("b", "x", "5"), ("c", "2", "3")], "t string, r string, b string")
    picked = positional_project(df, {"title": 1, "revenue": 2}, numeric=("revenue",))
    assert [tuple(r) for r in picked.collect()] == [("a", 1500.0), ("b", None), ("c", 2.0)]
    assert [r.t for r in filter_positive(df, "r", "b").collect()] == ["c"]


def test_copies_of_one_row_spread_over_partitions(spark):
    from reelhouse.operators.catalog import sorted_by_release
    from reelhouse.schemas import FILM_COLUMNS, FILM_SCHEMA

    row = tuple([1] + ["1/2/03" if c == "release_date" else None for c in FILM_COLUMNS[1:]])
    copies = spark.createDataFrame([row] * 3000, FILM_SCHEMA).repartition(4)
    out = sorted_by_release(copies, partitions=8)
    sizes = out.rdd.glom().map(len).collect()
    assert sum(sizes) == 3000 and max(sizes) < 3000
    assert sorted(r.position for r in out.select("position").collect()) == list(range(1, 3001))


def test_sequence_is_dense_with_many_shuffle_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
        got = sorted(r.seq for r in with_sequence(df, ["k"], "seq").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == list(range(1, 501))


def test_export_loads_to_the_same_typed_table(spark, data_root, scratch):
    from reelhouse.operators.catalog import typed_catalog
    from reelhouse.plans.catalog_jobs import films, load_typed_export
    from reelhouse.sources.catalog_csv import convert_delimiter

    raw = films(spark, os.path.join(data_root, "odd"))
    write_csv(raw, f"{scratch}/export")
    tsv = convert_delimiter(spark, f"{scratch}/export", f"{scratch}/export_tsv", ",", "\t")
    assert as_multiset(tsv) == as_multiset(raw)
    typed = load_typed_export(spark, f"{scratch}/export_tsv", f"{scratch}/typed", sep="\t")
    assert as_multiset(typed) == as_multiset(typed_catalog(raw))


def test_catalogue_jobs_answer_from_an_imported_export(spark, data_root, scratch):
    from reelhouse.plans import catalog_jobs as jobs

    source, own = os.path.join(data_root, "odd"), f"{scratch}/tables"
    write_csv(jobs.films(spark, source), f"{scratch}/export")
    jobs.import_export(spark, f"{scratch}/export", own)
    for job in (jobs.top_profit, jobs.total_revenue, jobs.top_director, jobs.genre_counts, jobs.movies_by_release_date):
        assert as_multiset(job(spark, own)) == as_multiset(job(spark, source))


def test_export_columns_are_taken_by_position(spark, scratch):
    path = f"{scratch}/foreign.csv"
    # A made-up export whose header names differ from the library's column names.
    header = ",".join(f"col{i}" for i in range(1, 22))
    row = ",".join(["42"] + [f"v{i}" for i in range(2, 22)])
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + row + "\n")
    got = read_csv(spark, path, FILM_SCHEMA).collect()
    assert got[0].film_id == 42 and got[0].original_title == "v6" and got[0].revenue_adj == "v21"


def test_sequence_is_exact_when_rows_carry_other_columns(spark):
    n = 400_000
    df = spark.range(n).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    got = with_sequence(df, ["k"], "seq").agg(
        F.count_distinct("seq").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high"),
        F.count_if(F.length("extra") == 64).alias("extra")).first()
    assert tuple(got) == (n, 1, n, n)


def test_ledger_has_one_header_line_and_keeps_rows_without_pid(spark, scratch):
    rows = spark.createDataFrame([(i if i % 5 else None, "404") for i in range(40)], "pid long, status string")
    append_ledger(rows.repartition(4), f"{scratch}/ledger")
    lines = [tuple(r) for r in read_ledger(spark, f"{scratch}/ledger").collect()]
    assert lines.count(("pid", "status/error")) == 1
    assert lines.count((None, "404")) == 8 and len(lines) == 41
