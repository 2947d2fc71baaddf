"""Catalogue rules on a handful of rows built here, including odd values."""

from __future__ import annotations

import pytest

from reelhouse.operators import catalog as ops
from reelhouse.schemas import FILM_COLUMNS, FILM_SCHEMA

# (film_id, title, cast, director, genres, release_date, rating, budget_adj, revenue_adj)
MOVIES = [
    (1, "Alpha", "Ann|Bo", "Dee", "Action|Drama", "6/9/15", "7.5", "100", "400"),
    (2, 'Beta, the "Sequel"', "Ann| Cy", "Dee|Eli", "Drama", "12/31/24", "7.6", "50", "1000.5"),
    (3, "Gamma", "Bo||Bo", "Eli", "Comedy|Drama ", "1/1/25", "9.0", "0", "20"),
    (4, "Delta", None, None, None, "2015-06-09", None, "300", "0"),
    (5, "Epsilon", "Ann", "Fay", "Action", "6/9/15", "3.1", "500", "200"),
    (6, "Zeta", "Cy", "Fay", "Comedy", "13/45/99", "8.0", "10", "1.5e3"),
]


def film_rows(spark, movies=MOVIES):
    rows = []
    for fid, title, cast, director, genres, date, rating, budget, revenue in movies:
        values = {c: None for c in FILM_COLUMNS}
        values.update(film_id=fid, original_title=title, cast_names=cast, director=director, genres=genres,
                      release_date=date, vote_average=rating, budget_adj=budget, revenue_adj=revenue)
        rows.append(tuple(values[c] for c in FILM_COLUMNS))
    return spark.createDataFrame(rows, FILM_SCHEMA)


@pytest.fixture(scope="module")
def films(spark):
    return film_rows(spark)


def titles(df):
    return [r.original_title for r in df.collect()]


def test_sort_by_release_date_newest_first(films):
    out = ops.sorted_by_release(films).orderBy("position")
    assert [r.film_id for r in out.collect()] == [2, 1, 5, 6, 3]
    assert [r.position for r in out.collect()] == [1, 2, 3, 4, 5]


def test_release_keys_pivot_and_impossible_dates(films):
    keys = {r.film_id: r.release_key for r in ops.release_date_keys(films).collect()}
    assert keys == {1: "2015-06-09", 2: "2024-12-31", 3: "1925-01-01", 4: None, 5: "2015-06-09", 6: "1999-13-45"}


def test_rated_above_is_strict_and_drops_null(films):
    assert sorted(r.film_id for r in ops.rated_above(films).collect()) == [2, 3, 6]


def test_rating_words_and_nan_are_not_numbers(spark):
    odd = film_rows(spark, [(7, "Odd", None, None, None, None, "NaN", None, None),
                            (8, "Odder", None, None, None, None, "abc", None, None),
                            (9, "Spaced", None, None, None, None, " 8.5 ", None, None)])
    assert [r.film_id for r in ops.rated_above(odd).collect()] == [9]


def test_revenue_extremes_compare_numbers(films):
    out = ops.revenue_extremes(films).collect()
    assert [(r.which, r.original_title) for r in out] == [("min", "Gamma"), ("max", "Zeta")]


def test_revenue_extremes_single_and_empty(spark):
    one = film_rows(spark, [(1, "Only", None, None, None, None, None, None, "5")])
    assert [r.which for r in ops.revenue_extremes(one).collect()] == ["min", "max"]
    none = film_rows(spark, [(1, "Zero", None, None, None, None, None, None, "0")])
    assert ops.revenue_extremes(none).collect() == []


def test_total_revenue_rounds_half_to_even_once(films):
    assert ops.total_revenue(films).collect()[0].total_revenue == 3120


def test_total_revenue_of_nothing_is_zero(spark):
    empty = film_rows(spark, [(1, "Zero", None, None, None, None, None, None, "unknown")])
    assert ops.total_revenue(empty).collect()[0].total_revenue == 0


def test_top_profit_keeps_losses_and_skips_zero_budget(films):
    out = [(r.title, r.profit) for r in ops.top_profit(films).collect()]
    assert out == [("Zeta", 1490), ("Beta, the \"Sequel\"", 950), ("Alpha", 300), ("Epsilon", -300)]


def test_top_director_tie_goes_to_smaller_name(films):
    assert [tuple(r) for r in ops.top_tokens(films, "director", "director").collect()] == [("Dee", 2)]


def test_top_cast_counts_repeats_in_a_row(films):
    assert [tuple(r) for r in ops.top_tokens(films, "cast_names", "cast_member").collect()] == [("Ann", 3)]
    counts = {r.cast_member: r.n for r in ops.token_counts(films, "cast_names", "cast_member").collect()}
    assert counts == {"Ann": 3, "Bo": 3, "Cy": 2}


def test_genre_counts_keep_trailing_space(films):
    out = [(r.rank, r.genre, r.n) for r in ops.genre_counts(films).collect()]
    assert sorted(out) == [(1, "Action", 2), (2, "Comedy", 2), (3, "Drama", 2), (4, "Drama ", 1)]


def test_quality_report_lists_every_check(films):
    report = {r.check: r.n for r in ops.catalog_quality_report(films).collect()}
    assert set(report) == set(ops.QUALITY_CHECKS)
    assert report["rows"] == 6 and report["no_release_key"] == 1 and report["revenue_not_positive"] == 1
    assert report["no_genre_token"] == 1 and report["no_cast_token"] == 1 and report["repeated_row"] == 0


def test_duplicate_film_ids_count_versions(spark):
    rows = MOVIES + [MOVIES[0], (1, "Alpha", "Ann|Bo", "Dee", "Action|Drama", "6/9/15", "7.9", "100", "400")]
    out = {r.film_id: (r.rows, r.versions) for r in ops.duplicate_film_ids(film_rows(spark, rows)).collect()}
    assert out == {1: (3, 2)}
