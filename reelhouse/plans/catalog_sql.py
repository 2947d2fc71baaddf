"""Oracle SQL (DuckDB) for the catalogue jobs, over a view named ``film_rows``.

Each constant states what one job returns, written directly from the rules,
and is used by the tests to check the Spark job.
"""

from __future__ import annotations

from reelhouse.plans.sql_fragments import (
    BUDGET, BUDGET_X, COLS, DATE_TEXT, RATING, RELEASE_KEY, REVENUE, REVENUE_X, TIES, is_not_number, tokens,
)


def _token_counts(col: str, alias: str) -> str:
    return f"SELECT t AS {alias}, count(*) AS n FROM (SELECT unnest({tokens(col)}) AS t FROM film_rows) GROUP BY t"


def _top_token(col: str, alias: str) -> str:
    return f"SELECT {alias}, n FROM ({_token_counts(col, alias)}) ORDER BY n DESC, {alias} LIMIT 1"


TOTAL_REVENUE = f"""
SELECT CAST(round_even(coalesce(sum(r), 0), 0) AS BIGINT) AS total_revenue
FROM (SELECT {REVENUE_X} AS r FROM film_rows) WHERE r > 0
"""

MOVIE_PROFIT = f"""
SELECT film_id, original_title AS title, {BUDGET} AS budget, {REVENUE} AS revenue,
       CAST({REVENUE_X} - {BUDGET_X} AS DOUBLE) AS profit,
       CAST(round_even({REVENUE_X} - {BUDGET_X}, 0) AS BIGINT) AS profit_whole
FROM film_rows WHERE {REVENUE} > 0 AND {BUDGET} > 0
"""

TOP_PROFIT = f"""
SELECT CAST(row_number() OVER (ORDER BY profit DESC, title ASC NULLS FIRST, film_id) AS INTEGER) AS rank,
       film_id, title, profit
FROM (SELECT film_id, title, profit_whole AS profit FROM ({MOVIE_PROFIT}))
QUALIFY rank <= 10
"""

RATED_ABOVE = f"SELECT {COLS} FROM film_rows WHERE {RATING} > 7.5"

RELEASE_DATE_KEYS = f"SELECT film_id, {DATE_TEXT} AS date_text, {RELEASE_KEY} AS release_key FROM film_rows"

SORTED_BY_RELEASE = f"""
SELECT {COLS}, row_number() OVER (ORDER BY k DESC, {TIES}) AS position
FROM (SELECT *, {RELEASE_KEY} AS k FROM film_rows) WHERE k IS NOT NULL
"""

REVENUE_EXTREMES = f"""
WITH q AS (SELECT *, {REVENUE} AS rv FROM film_rows WHERE {REVENUE} > 0),
lo AS (SELECT * FROM q ORDER BY rv ASC, {TIES} LIMIT 1),
hi AS (SELECT * FROM q ORDER BY rv DESC, {TIES} LIMIT 1)
SELECT {COLS}, 'min' AS which FROM lo UNION ALL SELECT {COLS}, 'max' AS which FROM hi
"""

DIRECTOR_COUNTS = _token_counts("director", "director")
CAST_MEMBER_COUNTS = _token_counts("cast_names", "cast_member")
TOP_DIRECTOR = _top_token("director", "director")
TOP_CAST_MEMBER = _top_token("cast_names", "cast_member")

GENRE_COUNTS = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS rank, genre, n
FROM ({_token_counts("genres", "genre")})
"""

GENRE_TOTALS = _token_counts("genres", "genre")

GENRE_COUNTS_BY_DECADE = f"""
SELECT CAST(substr(k, 1, 3) || '0' AS INTEGER) AS decade, g AS genre, count(*) AS n
FROM (SELECT {RELEASE_KEY} AS k, unnest({tokens("genres")}) AS g FROM film_rows)
WHERE k IS NOT NULL GROUP BY ALL
"""

REVENUE_BY_GENRE = f"""
SELECT g AS genre, count(*) AS n, CAST(round_even(sum(r), 0) AS BIGINT) AS total_revenue
FROM (SELECT {REVENUE_X} AS r, unnest({tokens("genres")}) AS g FROM film_rows)
WHERE r > 0 GROUP BY g
"""

YEARLY_REVENUE_PROFIT = f"""
SELECT CAST(substr(k, 1, 4) AS INTEGER) AS year, count(*) AS movies,
       CAST(round_even(coalesce(sum(CASE WHEN rv > 0 THEN rx END), 0), 0) AS BIGINT) AS total_revenue,
       CAST(round_even(coalesce(sum(CASE WHEN rv > 0 AND bd > 0 THEN rx - bx END), 0), 0) AS BIGINT) AS total_profit
FROM (SELECT {RELEASE_KEY} AS k, {REVENUE} AS rv, {BUDGET} AS bd, {REVENUE_X} AS rx, {BUDGET_X} AS bx FROM film_rows)
WHERE k IS NOT NULL GROUP BY 1
"""

TOP_CAST_PER_GENRE = f"""
WITH pairs AS (
    SELECT g AS genre, c AS cast_member, count(*) AS n
    FROM (SELECT g, unnest(cs) AS c
          FROM (SELECT unnest({tokens("genres")}) AS g, {tokens("cast_names")} AS cs FROM film_rows))
    GROUP BY ALL
)
SELECT genre, cast_member, n FROM pairs
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY n DESC, cast_member) = 1
"""

DIRECTOR_PROFIT_LEADERS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, director) AS INTEGER) AS rank, director, movies, total_profit
FROM (
    SELECT d AS director, count(*) AS movies, CAST(round_even(sum(p), 0) AS BIGINT) AS total_profit
    FROM (SELECT {REVENUE_X} - {BUDGET_X} AS p, unnest({tokens("director")}) AS d FROM film_rows
          WHERE {REVENUE} > 0 AND {BUDGET} > 0)
    GROUP BY d)
QUALIFY rank <= 10
"""

HOT_GENRE_SHARE = f"""
SELECT g AS genre, count(*) AS n_all, count_if(h) AS n_high, count_if(h) / count(*) AS share
FROM (SELECT coalesce({RATING} > 7.5, false) AS h, unnest({tokens("genres")}) AS g FROM film_rows)
GROUP BY g
"""

DUPLICATE_FILM_IDS = f"""
SELECT film_id, sum(copies) AS rows, count(*) AS versions
FROM (SELECT {COLS}, count(*) AS copies FROM film_rows GROUP BY ALL)
GROUP BY film_id HAVING sum(copies) >= 2
"""

CATALOG_QUALITY_REPORT = f"""
WITH base AS (
    SELECT count(*) AS rows,
           count(*) - count(DISTINCT film_id) AS repeated_film_id,
           count_if({RELEASE_KEY} IS NULL) AS no_release_key,
           count_if({is_not_number("vote_average")}) AS rating_not_number,
           count_if({is_not_number("revenue_adj")}) AS revenue_not_number,
           count_if({is_not_number("budget_adj")}) AS budget_not_number,
           count_if(coalesce({REVENUE} <= 0, true)) AS revenue_not_positive,
           count_if(coalesce(len({tokens("genres")}), 0) = 0) AS no_genre_token,
           count_if(coalesce(len({tokens("cast_names")}), 0) = 0) AS no_cast_token
    FROM film_rows
),
rep AS (SELECT (SELECT count(*) FROM film_rows) - (SELECT count(*) FROM (SELECT DISTINCT {COLS} FROM film_rows))
        AS repeated_row)
SELECT * FROM (VALUES
    ('rows', (SELECT rows FROM base)), ('repeated_row', (SELECT repeated_row FROM rep)),
    ('repeated_film_id', (SELECT repeated_film_id FROM base)), ('no_release_key', (SELECT no_release_key FROM base)),
    ('rating_not_number', (SELECT rating_not_number FROM base)),
    ('revenue_not_number', (SELECT revenue_not_number FROM base)),
    ('budget_not_number', (SELECT budget_not_number FROM base)),
    ('revenue_not_positive', (SELECT revenue_not_positive FROM base)),
    ('no_genre_token', (SELECT no_genre_token FROM base)), ('no_cast_token', (SELECT no_cast_token FROM base))
) AS t("check", n)
"""

CATALOG_LOAD_TYPED = f"""
SELECT film_id, original_title AS title, cast_names, director, genres, release_date,
       {RATING} AS vote_average, {BUDGET} AS budget, {REVENUE} AS revenue, {RELEASE_KEY} AS release_key
FROM film_rows
"""

CATALOG_ROUND_TRIP = f"SELECT {COLS} FROM film_rows"

HEAVY_HITTER_CAST_MEMBERS = f"""
WITH c AS ({_token_counts("cast_names", "cast_member")})
SELECT cast_member, n AS n_estimate FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)
"""

RELEASE_YEAR_MISMATCH = f"""
SELECT CAST(substr(k, 1, 3) || '0' AS INTEGER) AS decade, count(*) AS dated,
       count(*) FILTER (WHERE y IS NULL) AS no_year,
       count(*) FILTER (WHERE y IS NOT NULL AND NOT coalesce(
           CASE WHEN regexp_full_match(trim(y), '[0-9]+') THEN TRY_CAST(trim(y) AS INTEGER) END
           = CAST(substr(k, 1, 4) AS INTEGER), false)) AS mismatched
FROM (SELECT {RELEASE_KEY} AS k, release_year AS y FROM film_rows) WHERE k IS NOT NULL GROUP BY 1
"""
