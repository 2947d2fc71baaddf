"""Catalogue jobs: each reads the catalogue table from ``data_dir`` and returns its result.

Jobs that publish a file (CSV exports, the typed table) write below a fresh
folder of the shared checkpoint location and return what they wrote, read
back, so the result proves the written file.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_exact, parse_number, round_half_even
from reelhouse.functions.tokens import split_tokens
from reelhouse.operators import catalog as ops
from reelhouse.operators import linked_tables, revenue_model, sketches
from reelhouse.operators.costars import costar_distances
from reelhouse.schemas import FILM_COLUMNS, FILM_SCHEMA, REVENUE, TITLE
from reelhouse.session import materialize, work_dir
from reelhouse.sources.catalog_csv import read_csv, write_csv
from reelhouse.sources.split_csv import read_split_csv
from reelhouse.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue table with its explicit all-text schema."""
    return read_table(spark, data_dir, "film_rows")


def write_typed(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the typed table and the non-numeric money/rating texts; return the typed table."""
    ops.typed_catalog(raw).write.mode("errorifexists").parquet(f"{out}/typed")
    ops.number_rejects(raw).write.mode("errorifexists").parquet(f"{out}/not_numbers")
    n = spark.read.parquet(f"{out}/not_numbers").select("film_id").count()
    log.info("typed catalogue: %d money or rating values are not numbers", n)
    return spark.read.parquet(f"{out}/typed")


def catalog_load_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the analysed fields, write the typed table and a table of non-numeric texts."""
    return write_typed(spark, films(spark, data_dir), out_dir or work_dir(spark, "catalog_load_typed"))


def load_typed_export(spark: SparkSession, export_path: str, out_dir: str | None = None,
                      sep: str = ",") -> DataFrame:
    """Read a catalogue CSV export with the explicit all-text schema and write its typed table."""
    raw = read_csv(spark, export_path, FILM_SCHEMA, sep)
    return write_typed(spark, raw, out_dir or work_dir(spark, "load_typed_export"))


def import_export(spark: SparkSession, export_path: str, data_dir: str, sep: str = ",") -> DataFrame:
    """Store a catalogue CSV export as the table in ``data_dir`` that every catalogue job reads.

    Many tasks read the export, even a single file whose values span lines. An
    existing table is never replaced.
    """
    rows = read_split_csv(spark, export_path, FILM_SCHEMA, sep)
    rows.write.mode("errorifexists").parquet(table_path(data_dir, "film_rows"))
    return films(spark, data_dir)


def movies_by_release_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write dated rows newest first as CSV; return them with their position."""
    out = out_dir or work_dir(spark, "movies_by_release_date")
    ops.sorted_by_release(films(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/ordered")
    ordered = spark.read.parquet(f"{out}/ordered")
    # Part file i holds the i-th range of positions, sorted.
    in_order = ordered.repartitionByRange("position").sortWithinPartitions("position")
    write_csv(in_order.select(*FILM_COLUMNS), f"{out}/csv")
    return ordered


def movies_rated_above(spark: SparkSession, data_dir: str, threshold: float = ops.RATING_THRESHOLD,
                       out_dir: str | None = None) -> DataFrame:
    """Write rows rated above the threshold as CSV and return them as read back."""
    out = out_dir or work_dir(spark, "movies_rated_above")
    write_csv(ops.rated_above(films(spark, data_dir), threshold), f"{out}/csv")
    return read_csv(spark, f"{out}/csv", FILM_SCHEMA)


def revenue_extremes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lowest- and highest-revenue rows (min first) as CSV; return them tagged."""
    out = out_dir or work_dir(spark, "revenue_extremes")
    rows = ops.revenue_extremes(films(spark, data_dir))
    rows.write.mode("errorifexists").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    # At most two rows: one file keeps min before max.
    write_csv(stored.coalesce(1).orderBy(F.col("which").desc()).select(*FILM_COLUMNS), f"{out}/csv")
    return stored


def catalog_csv_to_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as tab-separated text and read it back with the same schema."""
    out = out_dir or work_dir(spark, "catalog_csv_to_tsv")
    write_csv(films(spark, data_dir), f"{out}/tsv", sep="\t")
    return read_csv(spark, f"{out}/tsv", FILM_SCHEMA, sep="\t")


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total of positive revenue, rounded once halves to even; 0 when nothing qualifies."""
    return ops.total_revenue(films(spark, data_dir))


def top_profit(spark: SparkSession, data_dir: str, k: int = ops.TOP_PROFIT_K) -> DataFrame:
    """The k rows with the largest whole-number profit (revenue - budget, both positive), ranked."""
    return ops.top_profit(films(spark, data_dir), k)


def movie_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of every row with positive budget and revenue, as a double and rounded."""
    return ops.movie_profit(films(spark, data_dir))


def top_director(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k most credited directors, ties to the smaller name."""
    return ops.top_tokens(films(spark, data_dir), "director", "director", k)


def top_cast_member(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k most listed cast members, ties to the smaller name."""
    return ops.top_tokens(films(spark, data_dir), "cast_names", "cast_member", k)


def director_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit count of every director token."""
    return ops.token_counts(films(spark, data_dir), "director", "director")


def cast_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count of every cast member token."""
    return ops.token_counts(films(spark, data_dir), "cast_names", "cast_member")


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count and rank of every genre, most frequent first."""
    return ops.genre_counts(films(spark, data_dir))


def release_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The M/D/YY text and sortable release key of every row (null when none)."""
    return ops.release_date_keys(films(spark, data_dir))


def genre_counts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per (release decade, genre)."""
    return ops.genre_counts_by_decade(films(spark, data_dir))


def revenue_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rows with positive revenue and their exact revenue total."""
    return ops.revenue_by_genre(films(spark, data_dir))


def yearly_revenue_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: rows, total positive revenue and total profit."""
    return ops.yearly_revenue_profit(films(spark, data_dir))


def top_cast_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the cast member with the most (genre, cast) pairs."""
    return ops.top_cast_per_genre(films(spark, data_dir))


def director_profit_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k directors with the largest total profit of their credited movies."""
    return ops.director_profit_leaders(films(spark, data_dir), k)


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each usability check, one row per check."""
    return ops.catalog_quality_report(films(spark, data_dir))


def duplicate_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids on several rows, with row and distinct-version counts."""
    return ops.duplicate_film_ids(films(spark, data_dir))


def hot_genre_share(spark: SparkSession, data_dir: str, threshold: float = ops.RATING_THRESHOLD) -> DataFrame:
    """Per genre: listings overall, listings in highly rated rows, and their share."""
    return ops.hot_genre_share(films(spark, data_dir), threshold)


def approx_distinct_cast_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct cast members (HyperLogLog++)."""
    tokens = films(spark, data_dir).select(F.explode(split_tokens("cast_names")).alias("cast_member"))
    return sketches.approx_distinct(tokens, "cast_member", "distinct_cast")


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of positive revenue."""
    rev = films(spark, data_dir).select(parse_number(REVENUE).alias("revenue")).where(F.col("revenue") > 0)
    return sketches.approx_quantiles(rev, "revenue", [0.25, 0.5, 0.75, 0.9, 0.99])


def heavy_hitter_cast_members(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Cast members holding at least ``share`` of all cast listings."""
    tokens = films(spark, data_dir).select(F.explode(split_tokens("cast_names")).alias("cast_member"))
    return sketches.heavy_hitters(tokens, "cast_member", share)


def release_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release decade: dated rows, rows without release_year and mismatching years."""
    return ops.release_year_mismatch(films(spark, data_dir))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared films that separate every cast member from the one listed most often."""
    return costar_distances(films(spark, data_dir))


def estimate_missing_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue estimate of every row; writes the estimates and their error over the test rows."""
    out = out_dir or work_dir(spark, "estimate_missing_revenue")
    revenue_model.estimate_revenue(films(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/estimates")
    estimates = spark.read.parquet(f"{out}/estimates")
    revenue_model.held_out_error(estimates).write.mode("errorifexists").parquet(f"{out}/test_error")
    log.info("revenue estimates: %s", spark.read.parquet(f"{out}/test_error").first())
    return estimates.select("film_id", "revenue", "estimate")


def catalog_to_linked_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as tables ``films``, ``names`` and ``links``; return the links."""
    out = out_dir or work_dir(spark, "catalog_to_linked_tables")
    rows = films(spark, data_dir)
    linked_tables.film_table(rows).write.mode("errorifexists").parquet(f"{out}/films")
    credits = materialize(linked_tables.credits(rows), "credits")
    linked_tables.name_table(credits).write.mode("errorifexists").parquet(f"{out}/names")
    linked_tables.link_table(credits, spark.read.parquet(f"{out}/names")).write.mode("errorifexists").parquet(f"{out}/links")
    return spark.read.parquet(f"{out}/links")


def catalog_report(spark: SparkSession, export_path: str, out_dir: str | None = None) -> DataFrame:
    """All seven catalogue answers from one CSV export: ``question``, ``rank``, ``name`` and ``value``.

    The export is parsed once. The rows sorted by release date, those rated above the
    threshold and those with the lowest and highest revenue are written as CSV, each
    below ``out_dir`` in a folder named for its question; for the first two the report
    gives the number of rows in the written files.
    """
    out = out_dir or work_dir(spark, "catalog_report")
    tables = f"{out}/tables"
    import_export(spark, export_path, tables)

    def answer(question: str, rows: DataFrame, rank: Column, name: Column, value: Column) -> DataFrame:
        return rows.select(F.lit(question).alias("question"), rank.cast("int").alias("rank"), name.cast("string").alias("name"),
                           value.cast("long").alias("value"))

    first, no_name, n = F.lit(1), F.lit(None), F.col("n")
    movies_by_release_date(spark, tables, f"{out}/movies_by_release_date")
    by_date = read_csv(spark, f"{out}/movies_by_release_date/csv").agg(F.count(F.lit(1)).alias("n"))
    rated = movies_rated_above(spark, tables, out_dir=f"{out}/movies_rated_above").agg(F.count(F.lit(1)).alias("n"))
    extremes = revenue_extremes(spark, tables, f"{out}/revenue_extremes")
    answers = [
        answer("movies_by_release_date", by_date, first, no_name, n),
        answer("movies_rated_above", rated, first, no_name, n),
        answer("revenue_extremes", extremes, F.when(F.col("which") == "min", 1).otherwise(2), F.col(TITLE),
               round_half_even(parse_exact(REVENUE))),
        answer("total_revenue", total_revenue(spark, tables), first, no_name, F.col("total_revenue")),
        answer("top_profit", top_profit(spark, tables), F.col("rank"), F.col("title"), F.col("profit")),
        answer("top_director", top_director(spark, tables), first, F.col("director"), n),
        answer("top_cast_member", top_cast_member(spark, tables), first, F.col("cast_member"), n),
        answer("genre_counts", genre_counts(spark, tables), F.col("rank"), F.col("genre"), n),
    ]
    return materialize(reduce(DataFrame.unionByName, answers), "catalog-answers")
