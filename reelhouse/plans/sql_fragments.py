"""SQL fragments shared by the oracle SQL of the jobs (DuckDB dialect).

Each fragment states one rule of the jobs in plain SQL over the stored tables,
so the oracle queries read like the rules they check.
"""

from __future__ import annotations

from reelhouse.schemas import FILM_COLUMNS

# Decimal literal with optional sign, fraction and exponent (same rule as the Spark jobs).
DECIMAL_LITERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Whole-value M/D/YY date.
MDY = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})"


def num(c: str) -> str:
    """Text as a double when it is a decimal literal after trimming spaces."""
    return f"(CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_LITERAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def exact(c: str) -> str:
    """Text as an exact decimal when it is a decimal literal."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_LITERAL}') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(38,10)) END)")


def tokens(c: str) -> str:
    """Pipe-separated names, leading spaces removed, empty names dropped."""
    return f"list_filter(list_transform(string_split({c}, '|'), lambda t: ltrim(t, ' ')), lambda t: t <> '')"


def is_not_number(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT coalesce(regexp_full_match(trim({c}), '{DECIMAL_LITERAL}'), false))"


DATE_TEXT = "coalesce(" + ", ".join(
    f"CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '{MDY}') THEN CAST({c} AS VARCHAR) END" for c in FILM_COLUMNS
) + ")"


def date_key(t: str) -> str:
    """YYYY-MM-DD key of an M/D/YY text (years below 25 in the 2000s)."""
    yy = f"regexp_extract({t}, '{MDY}', 3)"
    return (f"(CASE WHEN {t} IS NOT NULL THEN "
            f"(CASE WHEN CAST({yy} AS INTEGER) < 25 THEN '20' ELSE '19' END) || {yy} || '-' || "
            f"lpad(regexp_extract({t}, '{MDY}', 1), 2, '0') || '-' || lpad(regexp_extract({t}, '{MDY}', 2), 2, '0') END)")


RELEASE_KEY = date_key(DATE_TEXT)

COLS = ", ".join(FILM_COLUMNS)
TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in FILM_COLUMNS)

REVENUE = num("revenue_adj")
BUDGET = num("budget_adj")
RATING = num("vote_average")
REVENUE_X = exact("revenue_adj")
BUDGET_X = exact("budget_adj")

# ---- ingestion ---------------------------------------------------------------------------------

# Per fetch: the chosen row of every attempt number 1..7, its kind (1 OK, 2 404, 3 exception, 4 other)
# and the fetch's settled status (null while pending).
SETTLED = """
chosen AS (
    SELECT * FROM fetch_attempts WHERE attempt BETWEEN 1 AND 7
    QUALIFY row_number() OVER (PARTITION BY fetch_id, attempt ORDER BY attempt_id) = 1
),
kinds AS (
    SELECT *, CASE
        WHEN http_status = 200 AND error_type IS NULL
             AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN 1
        WHEN http_status = 404 THEN 2
        WHEN error_type IS NOT NULL OR http_status = 200 THEN 3
        ELSE 4 END AS kind
    FROM chosen
),
per_fetch AS (
    SELECT fetch_id,
           min(CASE WHEN kind IN (1, 2) THEN attempt END) AS dec_attempt,
           max(attempt) AS last_attempt,
           bool_or(attempt = 7) AS has_last,
           arg_max(coalesce(error_type, 'Unknown'), attempt) FILTER (WHERE kind = 3) AS last_exc
    FROM kinds GROUP BY fetch_id
),
fetches AS (
    SELECT fetch_id, min(run_id) AS run_id, min(pid) AS pid FROM fetch_attempts GROUP BY fetch_id
),
settled AS (
    SELECT f.fetch_id, f.run_id, f.pid, p.dec_attempt, p.last_attempt, d.body AS dec_body,
           d.requested_at AS dec_requested_at,
           CASE WHEN d.kind = 1 THEN 'OK' WHEN d.kind = 2 THEN '404'
                WHEN p.has_last THEN 'FAIL (' || coalesce(p.last_exc, 'Unknown') || ')' END AS status
    FROM fetches f
    LEFT JOIN per_fetch p ON p.fetch_id = f.fetch_id
    LEFT JOIN kinds d ON d.fetch_id = f.fetch_id AND d.attempt = p.dec_attempt
)"""


def json_int(doc: str, path: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS BIGINT) END)")


def json_str(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END)"


def json_num(doc: str, path: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END)")


def product_fields(doc: str) -> str:
    """The six product fields of a JSON object body."""
    images = (f"(CASE WHEN json_type({doc}, '$.images') = 'ARRAY' THEN list_filter(list_transform("
              f"CAST(json_extract({doc}, '$.images') AS JSON[]), lambda e: {json_str('e', '$.base_url')}), "
              f"lambda u: u IS NOT NULL AND u <> '') ELSE []::VARCHAR[] END)")
    description = (f"(CASE WHEN json_extract({doc}, '$.description') IS NULL THEN '' "
                   f"ELSE {json_str(doc, '$.description')} END)")
    return (f"{json_int(doc, '$.id')} AS id, {json_str(doc, '$.name')} AS name, "
            f"{json_str(doc, '$.url_key')} AS url_key, {json_num(doc, '$.price')} AS price, "
            f"{description} AS description, {images} AS images_url")


# Batch files with number, readability and element count; stored items of readable files.
BATCH_VIEW = r"""
bfiles AS (
    SELECT file_name, written_at, content,
           CASE WHEN regexp_full_match(regexp_extract(file_name, '_([^_]*)\.json$', 1), '[0-9]+')
                THEN TRY_CAST(regexp_extract(file_name, '_([^_]*)\.json$', 1) AS INTEGER) END AS batch,
           CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END AS readable
    FROM batch_files WHERE regexp_full_match(file_name, 'products_.*\.json')
),
bview AS (
    SELECT *, CASE WHEN readable THEN json_array_length(content) END AS n_items FROM bfiles
),
items AS (
    SELECT file_name, batch, position, e FROM (
        SELECT file_name, batch, unnest(CAST(content AS JSON[])) AS e,
               unnest(range(1, CAST(json_array_length(content) AS BIGINT) + 1)) AS position
        FROM bview WHERE readable)
    WHERE json_type(e) <> 'NULL'
),
stored AS (
    SELECT DISTINCT """ + json_int("e", "$.id") + r""" AS pid FROM items WHERE """ + json_int("e", "$.id") + r""" IS NOT NULL
),
ledger_ok AS (
    SELECT row_no, CAST(pid AS BIGINT) AS pid, status FROM failure_ledger
    WHERE regexp_full_match(pid, '[0-9]+') AND TRY_CAST(pid AS BIGINT) IS NOT NULL
),
completed AS (
    SELECT pid FROM stored UNION SELECT pid FROM ledger_ok
),
top_file AS (
    SELECT * FROM bview WHERE batch IS NOT NULL ORDER BY batch DESC, written_at DESC, file_name DESC LIMIT 1
),
resume AS (
    SELECT CAST(CASE WHEN t.batch IS NULL THEN 1 WHEN t.readable AND t.n_items < 1000 THEN t.batch
                     ELSE t.batch + 1 END AS INTEGER) AS next_batch,
           CAST(CASE WHEN t.readable AND t.n_items < 1000 THEN t.n_items ELSE 0 END AS INTEGER) AS fill,
           CAST((SELECT count(*) FROM bview WHERE NOT readable) AS INTEGER) AS unreadable,
           CASE WHEN t.readable AND t.n_items < 1000 THEN t.file_name END AS open_file
    FROM (SELECT 1 AS one) d LEFT JOIN top_file t ON true
)"""

VALID_LINES = r"""
valid_lines AS (
    SELECT line_no, CAST(f AS BIGINT) AS pid FROM (
        SELECT line_no, split_part(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',', 1) AS f FROM product_id_lines)
    WHERE regexp_full_match(f, '[0-9]+') AND TRY_CAST(f AS BIGINT) IS NOT NULL
)"""
