"""Catalogue analytics: filters, profit, revenue totals, rankings and token counts.

Every operator takes the raw catalogue (the 21 export columns, all text but
``film_id``) or its typed projection and returns a DataFrame. Money is summed
as exact decimals and rounded once, halves to even. Token counts aggregate
with map-side partial aggregation, so a name that fills a large share of the
rows is combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import first_date_text, iso_date_key
from reelhouse.functions.numbers import not_number_text, parse_exact, parse_number, round_half_even
from reelhouse.functions.tokens import split_tokens
from reelhouse.operators.ordering import with_sequence
from reelhouse.schemas import BUDGET, FILM_COLUMNS, RATING, REVENUE, TITLE

RATING_THRESHOLD = 7.5
TOP_PROFIT_K = 10


def _raw_cols(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in FILM_COLUMNS]


def row_tiebreak(df: DataFrame) -> list[Column]:
    """film_id, then every other export column in order; nulls first, code point order."""
    return [F.col(c).asc_nulls_first() for c in FILM_COLUMNS]


def release_key_of(df: DataFrame) -> Column:
    """Release key from the first column holding a whole M/D/YY value."""
    return iso_date_key(first_date_text([F.col(c).cast("string") for c in FILM_COLUMNS]))


def with_numbers(df: DataFrame) -> DataFrame:
    """Add parsed rating, budget and revenue (doubles) and exact money decimals."""
    return (
        df.withColumn("_rating", parse_number(RATING))
        .withColumn("_budget", parse_number(BUDGET))
        .withColumn("_revenue", parse_number(REVENUE))
        .withColumn("_budget_x", parse_exact(BUDGET))
        .withColumn("_revenue_x", parse_exact(REVENUE))
    )


def typed_catalog(film_rows: DataFrame) -> DataFrame:
    """Typed projection of the fields the analyses use, one row per input row."""
    return film_rows.select(
        "film_id",
        F.col(TITLE).alias("title"),
        "cast_names", "director", "genres", "release_date",
        parse_number(RATING).alias("vote_average"),
        parse_number(BUDGET).alias("budget"),
        parse_number(REVENUE).alias("revenue"),
        release_key_of(film_rows).alias("release_key"),
    )


def number_rejects(film_rows: DataFrame) -> DataFrame:
    """Rows whose money or rating text is present but not a number, one row per field."""
    checks = [(RATING, "vote_average"), (BUDGET, "budget"), (REVENUE, "revenue")]
    parts = [
        film_rows.where(not_number_text(src)).select(
            "film_id", F.lit(name).alias("field"), F.col(src).alias("text"))
        for src, name in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def positional_project(df: DataFrame, positions: dict[str, int], numeric: tuple[str, ...] = ()) -> DataFrame:
    """Select columns by 1-based position under new names; ``numeric`` names are parsed as numbers."""
    cols = []
    for name, pos in positions.items():
        c = F.col(df.columns[pos - 1])
        cols.append((parse_number(c) if name in numeric else c).alias(name))
    return df.select(*cols)


def filter_positive(df: DataFrame, *cols: str) -> DataFrame:
    """Rows whose every listed text column is a number above zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(parse_number(c) > 0, F.lit(False))
    return df.where(cond)


def filter_dated(film_rows: DataFrame) -> DataFrame:
    """Rows that hold a whole M/D/YY value in some column."""
    return film_rows.where(release_key_of(film_rows).isNotNull())


def rated_above(film_rows: DataFrame, threshold: float = RATING_THRESHOLD) -> DataFrame:
    """Whole rows rated strictly above the threshold; unparseable ratings are dropped."""
    return film_rows.where(parse_number(RATING) > F.lit(threshold))


def release_date_keys(film_rows: DataFrame) -> DataFrame:
    """The matching M/D/YY text and its sortable key for every row."""
    date_text = first_date_text([F.col(c).cast("string") for c in FILM_COLUMNS])
    return film_rows.select("film_id", date_text.alias("date_text"),
                            iso_date_key(date_text).alias("release_key"))


def sorted_by_release(film_rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dated rows newest first, numbered by ``position``; rows are otherwise unchanged."""
    keyed = (film_rows.withColumn("_key", release_key_of(film_rows)).where(F.col("_key").isNotNull())
             # Identical copies tie on every column; their scan position separates them so a
             # large group of copies can still be spread over several range partitions.
             .withColumn("_tie", F.monotonically_increasing_id()))
    order = [F.col("_key").desc()] + row_tiebreak(film_rows) + [F.col("_tie")]
    return with_sequence(keyed, order, "position", partitions).drop("_key", "_tie")


def movie_profit(film_rows: DataFrame) -> DataFrame:
    """Profit of every row with positive budget and revenue; losses are kept."""
    n = with_numbers(film_rows).where((F.col("_revenue") > 0) & (F.col("_budget") > 0))
    exact = F.col("_revenue_x") - F.col("_budget_x")
    return n.select(
        "film_id", F.col(TITLE).alias("title"),
        F.col("_budget").alias("budget"), F.col("_revenue").alias("revenue"),
        exact.cast("double").alias("profit"), round_half_even(exact).alias("profit_whole"),
    )


def top_profit(film_rows: DataFrame, k: int = TOP_PROFIT_K) -> DataFrame:
    """The k rows with the largest rounded profit; ties by title, then film_id."""
    p = movie_profit(film_rows)
    top = p.orderBy(F.col("profit_whole").desc(), F.col("title").asc_nulls_first(),
                    F.col("film_id").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("profit_whole").desc(), F.col("title").asc_nulls_first(), F.col("film_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "film_id", "title",
                      F.col("profit_whole").alias("profit"))


def total_revenue(film_rows: DataFrame) -> DataFrame:
    """Exact sum of positive revenue, rounded once; 0 when nothing qualifies."""
    rev = parse_exact(REVENUE)
    return film_rows.where(rev > 0).agg(
        round_half_even(F.coalesce(F.sum(rev), F.lit(0))).alias("total_revenue"))


def revenue_extremes(film_rows: DataFrame) -> DataFrame:
    """The row with the lowest positive revenue ('min'), then the highest ('max').

    A single aggregation keeps, per task, only the best candidate of each kind,
    so no sort of the table is needed. A sole qualifying row appears twice.
    """
    rev = parse_number(REVENUE)
    q = film_rows.withColumn("_rev", rev).where(F.col("_rev") > 0)
    row = F.struct(*_raw_cols(film_rows))
    ties = [F.col(c) for c in FILM_COLUMNS]
    low = F.min_by(row, F.struct(F.col("_rev"), *ties))
    high = F.min_by(row, F.struct(-F.col("_rev"), *ties))
    picked = q.agg(low.alias("lo"), high.alias("hi"), F.count(F.lit(1)).alias("n")).where("n > 0")
    both = picked.select(F.explode(F.array(
        F.struct(F.lit(0).alias("_o"), F.lit("min").alias("which"), F.col("lo").alias("r")),
        F.struct(F.lit(1).alias("_o"), F.lit("max").alias("which"), F.col("hi").alias("r")),
    )).alias("e"))
    return both.select(*[F.col(f"e.r.{c}").alias(c) for c in FILM_COLUMNS], F.col("e.which").alias("which"),
                       F.col("e._o").alias("_o")).orderBy("_o").drop("_o")


def token_counts(film_rows: DataFrame, col: str, alias: str) -> DataFrame:
    """Occurrences of every token of a pipe-list column."""
    return (film_rows.select(F.explode(split_tokens(col)).alias(alias))
            .groupBy(alias).agg(F.count(F.lit(1)).alias("n")))


def top_tokens(film_rows: DataFrame, col: str, alias: str, k: int = 1) -> DataFrame:
    """The k most frequent tokens; ties go to the smaller name by code point."""
    return token_counts(film_rows, col, alias).orderBy(F.col("n").desc(), F.col(alias).asc()).limit(k)


def genre_counts(film_rows: DataFrame) -> DataFrame:
    """Every genre with its count and rank (count descending, name ascending)."""
    counts = token_counts(film_rows, "genres", "genre")
    ranked = with_sequence(counts, [F.col("n").desc(), F.col("genre").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "genre", "n")


def genre_counts_by_decade(film_rows: DataFrame) -> DataFrame:
    key = release_key_of(film_rows)
    return (film_rows.select(key.alias("k"), F.explode(split_tokens("genres")).alias("genre"))
            .where(F.col("k").isNotNull())
            .select(F.concat(F.substring("k", 1, 3), F.lit("0")).cast("int").alias("decade"), "genre")
            .groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("n")))


def revenue_by_genre(film_rows: DataFrame) -> DataFrame:
    rev = parse_exact(REVENUE)
    return (film_rows.select(rev.alias("rev"), F.explode(split_tokens("genres")).alias("genre"))
            .where(F.col("rev") > 0)
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n"), round_half_even(F.sum("rev")).alias("total_revenue")))


def yearly_revenue_profit(film_rows: DataFrame) -> DataFrame:
    n = with_numbers(film_rows).withColumn("_key", release_key_of(film_rows)).where(F.col("_key").isNotNull())
    rev_ok = F.col("_revenue") > 0
    both_ok = rev_ok & (F.col("_budget") > 0)
    return (n.groupBy(F.substring("_key", 1, 4).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("movies"),
                 round_half_even(F.coalesce(F.sum(F.when(rev_ok, F.col("_revenue_x"))), F.lit(0))).alias("total_revenue"),
                 round_half_even(F.coalesce(F.sum(F.when(both_ok, F.col("_revenue_x") - F.col("_budget_x"))),
                                            F.lit(0))).alias("total_profit")))


def top_cast_per_genre(film_rows: DataFrame) -> DataFrame:
    """Per genre, the cast member with the most (genre, cast) pairs; ties to the smaller name."""
    pairs = (film_rows.select(split_tokens("genres").alias("g"), split_tokens("cast_names").alias("c"))
             .where((F.size("g") > 0) & (F.size("c") > 0))
             .select(F.explode("g").alias("genre"), "c")
             .select("genre", F.explode("c").alias("cast_member"))
             .groupBy("genre", "cast_member").agg(F.count(F.lit(1)).alias("n")))
    best = pairs.groupBy("genre").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("cast_member"))).alias("b"))
    return best.select("genre", F.col("b.cast_member").alias("cast_member"), (-F.col("b.neg")).alias("n"))


def director_profit_leaders(film_rows: DataFrame, k: int = 10) -> DataFrame:
    n = with_numbers(film_rows).where((F.col("_revenue") > 0) & (F.col("_budget") > 0))
    per = (n.select((F.col("_revenue_x") - F.col("_budget_x")).alias("p"),
                    F.explode(split_tokens("director")).alias("director"))
           .groupBy("director")
           .agg(F.count(F.lit(1)).alias("movies"), round_half_even(F.sum("p")).alias("total_profit")))
    top = per.orderBy(F.col("total_profit").desc(), F.col("director").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("total_profit").desc(), F.col("director").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "director", "movies", "total_profit")


def hot_genre_share(film_rows: DataFrame, threshold: float = RATING_THRESHOLD) -> DataFrame:
    high = F.coalesce(parse_number(RATING) > F.lit(threshold), F.lit(False))
    return (film_rows.select(high.alias("high"), F.explode(split_tokens("genres")).alias("genre"))
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_all"), F.count_if("high").alias("n_high"))
            .withColumn("share", F.col("n_high") / F.col("n_all")))


def row_digest(film_rows: DataFrame) -> Column:
    """SHA-256 of the row's JSON form (nulls written), identifying the exact row text.

    Equal rows have equal digests and, short of a SHA-256 collision, different
    rows have different ones, so rows can be compared by shuffling 32 bytes
    instead of every text column.
    """
    return F.sha2(F.to_json(F.struct(*_raw_cols(film_rows)), {"ignoreNullFields": "false"}), 256)


def duplicate_film_ids(film_rows: DataFrame) -> DataFrame:
    versions = (film_rows.groupBy("film_id", row_digest(film_rows).alias("_digest"))
                .agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("film_id")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


QUALITY_CHECKS = [
    "rows", "repeated_row", "repeated_film_id", "no_release_key", "rating_not_number",
    "revenue_not_number", "budget_not_number", "revenue_not_positive", "no_genre_token", "no_cast_token",
]


def catalog_quality_report(film_rows: DataFrame) -> DataFrame:
    """Rows failing each usability check; every check is reported, zero or not.

    Each row is reduced to its flags and digest before the shuffle, so only a
    few bytes per row move; identical rows are counted once by digest for the
    repeated-row check.
    """
    rev = parse_number(REVENUE)
    row_checks = {
        "no_release_key": release_key_of(film_rows).isNull(),
        "rating_not_number": not_number_text(RATING),
        "revenue_not_number": not_number_text(REVENUE),
        "budget_not_number": not_number_text(BUDGET),
        "revenue_not_positive": F.coalesce(rev <= 0, F.lit(True)),
        "no_genre_token": F.coalesce(F.size(split_tokens("genres")), F.lit(0)) == 0,
        "no_cast_token": F.coalesce(F.size(split_tokens("cast_names")), F.lit(0)) == 0,
    }
    flags = film_rows.select("film_id", row_digest(film_rows).alias("_digest"),
                             *[cond.cast("int").alias(name) for name, cond in row_checks.items()])
    # Copies share every flag, so max keeps the row's own value.
    d = flags.groupBy("film_id", "_digest").agg(F.count(F.lit(1)).alias("_copies"),
                                                *[F.max(name).alias(name) for name in row_checks])
    c = F.col("_copies")
    agg = d.agg(
        F.sum(c).cast("long").alias("rows"),
        (F.sum(c) - F.count(F.lit(1))).cast("long").alias("repeated_row"),
        (F.sum(c) - F.count_distinct("film_id")).cast("long").alias("repeated_film_id"),
        *[F.sum(c * F.col(name)).cast("long").alias(name) for name in row_checks],
    )
    pairs = ", ".join(f"'{name}', coalesce({name}, 0L)" for name in QUALITY_CHECKS)
    return agg.selectExpr(f"stack({len(QUALITY_CHECKS)}, {pairs}) as (check, n)")


def release_year_mismatch(film_rows: DataFrame) -> DataFrame:
    """Per release decade: dated rows, rows without a release_year, and rows whose
    release_year is not the year of their release key (text that is not a whole
    number counts as a mismatch)."""
    key = release_key_of(film_rows)
    year_text = F.trim(F.col("release_year"))
    year = F.when(year_text.rlike(r"^[0-9]+\z"), year_text.try_cast("int"))
    rows = (film_rows.select(key.alias("k"), F.col("release_year").alias("y"), year.alias("yn"))
            .where(F.col("k").isNotNull())
            .select(F.concat(F.substring("k", 1, 3), F.lit("0")).cast("int").alias("decade"),
                    F.substring("k", 1, 4).cast("int").alias("key_year"), "y", "yn"))
    return rows.groupBy("decade").agg(
        F.count(F.lit(1)).alias("dated"),
        F.count_if(F.col("y").isNull()).alias("no_year"),
        F.count_if(F.col("y").isNotNull() & ~F.coalesce(F.col("yn") == F.col("key_year"), F.lit(False)))
        .alias("mismatched"))
