"""A single CSV file with values over several lines, read in many pieces."""

from __future__ import annotations

import random

import pytest

from reelhouse.plans import catalog_jobs
from reelhouse.schemas import FILM_COLUMNS, FILM_SCHEMA
from reelhouse.sources.catalog_csv import read_csv, write_csv
from reelhouse.sources.split_csv import read_split_csv


@pytest.fixture()
def small_pieces(spark):
    """Splits of a few kilobytes, so that records lie across them."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in old:
        spark.conf.set(k, "4k")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_rows_survive_in_small_pieces(spark, scratch, small_pieces):
    rnd = random.Random(8)
    # Made-up values: quotes, commas, line breaks, blanks, empty and missing ones, a lone NUL character.
    parts = ['"', ",", "\n", " ", "a", "é", '""', "\n\n", "word", "\x00"]
    rows = [(i, *(rnd.choice([None, "", "\x00", "".join(rnd.choices(parts, k=rnd.randint(1, 9)))]) for _ in FILM_COLUMNS[1:]))
            for i in range(700)]
    rows.append((700, "\n".join(f'line {i} "' for i in range(3000)), *[None] * 19))  # one record over many pieces
    write_csv(spark.createDataFrame(rows, FILM_SCHEMA).coalesce(1), f"{scratch}/csv")
    read = read_split_csv(spark, f"{scratch}/csv")
    assert sorted(map(tuple, read.collect()), key=lambda r: r[0]) == rows
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv").collect()), key=lambda r: r[0]) == rows


def test_report_from_an_export_equals_the_single_answers(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    write_csv(catalog_jobs.films(spark, folder), f"{scratch}/export")
    report = catalog_jobs.catalog_report(spark, f"{scratch}/export", f"{scratch}/report").collect()
    got = {}
    for r in sorted(report, key=lambda r: r["rank"]):
        got.setdefault(r.question, []).append((r["rank"], r.name, r.value))
    extremes = catalog_jobs.revenue_extremes(spark, folder).collect()
    assert got == {
        "movies_by_release_date": [(1, None, catalog_jobs.movies_by_release_date(spark, folder).count())],
        "movies_rated_above": [(1, None, catalog_jobs.movies_rated_above(spark, folder).count())],
        "revenue_extremes": [(i, r.original_title, round(float(r.revenue_adj))) for i, r in enumerate(extremes, 1)],
        "total_revenue": [(1, None, catalog_jobs.total_revenue(spark, folder).first()[0])],
        "top_profit": [(r["rank"], r.title, r.profit) for r in catalog_jobs.top_profit(spark, folder).collect()],
        "top_director": [(1, *catalog_jobs.top_director(spark, folder).first())],
        "top_cast_member": [(1, *catalog_jobs.top_cast_member(spark, folder).first())],
        "genre_counts": [(r["rank"], r.genre, r.n) for r in catalog_jobs.genre_counts(spark, folder).orderBy("rank").collect()],
    }
