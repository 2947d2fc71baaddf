"""Co-star distances, revenue estimates and linked tables against plain versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import linked_tables, revenue_model
from reelhouse.operators.costars import costar_distances
from reelhouse.plans import catalog_jobs
from reelhouse.schemas import FILM_COLUMNS, FILM_SCHEMA


def film_rows(spark, rows):
    """Catalogue rows with the given columns, all others null."""
    return spark.createDataFrame([tuple(r.get(c) for c in FILM_COLUMNS) for r in rows], FILM_SCHEMA)


def names(cell):
    return [t.lstrip(" ") for t in (cell or "").split("|") if t.lstrip(" ")]


def plain_distances(cells):
    """Breadth-first search over lists of names."""
    lists, counts = [set(names(c)) for c in cells], Counter(t for c in cells for t in names(c))
    if not counts:
        return {}
    start = min(counts, key=lambda n: (-counts[n], n))
    found, latest = {start: 0}, {start}
    while latest:
        level = found[next(iter(latest))] + 1
        latest = set().union(*(m for m in lists if m & latest)).difference(found)
        found.update(dict.fromkeys(latest, level))
    return {n: found.get(n) for n in counts}


@pytest.mark.parametrize("cells", [
    ["a|b", "b|c|c", " c|d", "a", "a |x", "y|x", None, "", "|", "a"],
    [f"m{i}|m{i + 1}" for i in range(8)] + ["m0", "m0"],  # a chain from its end
    [None, "||"],
])
def test_costar_distances_match_a_plain_search(spark, cells):
    found = costar_distances(film_rows(spark, [{"film_id": i, "cast_names": c} for i, c in enumerate(cells)]))
    rows = [tuple(r) for r in found.collect()]
    assert dict(rows) == plain_distances(cells) and len(rows) == len(dict(rows))


def test_costar_distances_of_a_catalogue(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cells = [r.cast_names for r in catalog_jobs.films(spark, folder).select("cast_names").collect()]
    assert {r.cast_member: r.distance for r in catalog_jobs.costar_distance(spark, folder).collect()} == plain_distances(cells)


def test_revenue_estimates_beat_a_constant_and_ignore_test_rows(spark, data_root):
    rows = catalog_jobs.films(spark, os.path.join(data_root, "sf0.01"))
    estimates = revenue_model.estimate_revenue(rows)
    error = revenue_model.held_out_error(estimates).first()
    assert error.test_rows >= 40 and error.median_error <= 0.8 * error.constant_error
    got = estimates.select("film_id", "estimate").collect()
    assert len(got) == rows.count() and all(0 < r.estimate < float("inf") for r in got)
    # Other revenues in test rows, and other nominal revenues anywhere, change no estimate.
    test = F.col("film_id") % 5 == 0
    changed = rows.withColumn("revenue_adj", F.when(test, "123").otherwise(F.col("revenue_adj"))).withColumn("revenue", F.lit("9"))
    again = {(r.film_id, round(r.estimate, 2)) for r in revenue_model.estimate_revenue(changed).collect()}
    assert again == {(r.film_id, round(r.estimate, 2)) for r in got}


def test_revenue_estimates_without_anything_to_learn_from(spark):
    rows = film_rows(spark, [{"film_id": 5, "revenue_adj": "100"}, {"film_id": 1}, {"film_id": 2, "revenue_adj": "0"}])
    assert [r.estimate for r in revenue_model.estimate_revenue(rows).collect()] == [1.0] * 3
    assert revenue_model.estimate_revenue(rows.where("false")).collect() == []
    one = film_rows(spark, [{"film_id": 1, "revenue_adj": "100"}, {"film_id": 2, "budget_adj": "1e300"}])
    assert [round(r.estimate) for r in revenue_model.estimate_revenue(one).collect()] == [100, 100]


def test_linked_tables_hold_every_credit_once(spark, data_root, scratch):
    folder, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "linked")
    links = catalog_jobs.catalog_to_linked_tables(spark, folder, out).collect()
    rows = catalog_jobs.films(spark, folder).collect()
    expected = defaultdict(lambda: 10**9)
    for r in rows:
        for kind, (column, _) in linked_tables.LISTS.items():
            for i, name in enumerate(names(r[column]), 1):
                expected[r.film_id, kind, name] = min(expected[r.film_id, kind, name], i)
    assert {(r.film_id, r.kind, r.name): r.position for r in links} == expected and len(links) == len(expected)
    table = {r.name_id: (r.stands_for, r.name) for r in spark.read.parquet(f"{out}/names").collect()}
    assert all(table[r.name_id] == (linked_tables.LISTS[r.kind][1], r.name) for r in links)
    assert len(set(table.values())) == len(table) == spark.read.parquet(f"{out}/names").count()
    films = [tuple(r) for r in spark.read.parquet(f"{out}/films").collect()]
    kept = [c for c in FILM_COLUMNS if c not in {column for column, _ in linked_tables.LISTS.values()}]
    assert len(films) == len(set(films)) and set(films) == {tuple(r[c] for c in kept) for r in rows}


def test_people_who_act_and_direct_have_one_number(spark):
    credits = linked_tables.credits(film_rows(spark, [
        {"film_id": 1, "cast_names": "Ann|Bob", "director": "Ann", "genres": "Ann"}, {"film_id": 1, "cast_names": "Bob"}]))
    links = linked_tables.link_table(credits, linked_tables.name_table(credits)).collect()
    of = {(r.kind, r.name): r.name_id for r in links}
    assert of["cast", "Ann"] == of["director", "Ann"] != of["genre", "Ann"] and len(set(of.values())) == 3
    assert {(r.kind, r.name): r.position for r in links}["cast", "Bob"] == 1
