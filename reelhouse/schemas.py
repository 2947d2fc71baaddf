"""Schemas of the catalogue export and of the ingestion job's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of the catalogue export, in export order; all but film_id are raw text.
FILM_COLUMNS = [
    "film_id", "imdb_ref", "popularity", "budget", "revenue", "original_title",
    "cast_names", "homepage", "director", "tagline", "keywords", "overview",
    "runtime", "genres", "production_companies", "release_date", "vote_count",
    "vote_average", "release_year", "budget_adj", "revenue_adj",
]

FILM_SCHEMA = T.StructType(
    [T.StructField("film_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in FILM_COLUMNS[1:]]
)

# The columns the analyses read, by role.
TITLE = "original_title"
RATING = "vote_average"
BUDGET = "budget_adj"
REVENUE = "revenue_adj"

ID_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

ATTEMPT_COLUMNS = [
    "attempt_id", "run_id", "fetch_id", "pid", "attempt", "http_status",
    "error_type", "retry_after", "body", "requested_at", "recorded_at",
]

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType(), True),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("pid", T.LongType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("error_type", T.StringType(), True),
    T.StructField("retry_after", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
    T.StructField("recorded_at", T.TimestampNTZType(), True),
])

BATCH_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("written_at", T.TimestampNTZType(), True),
    T.StructField("content", T.StringType(), True),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType(), True),
    T.StructField("pid", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("url_key", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("images_url", T.ArrayType(T.StringType()), True),
])

# Header of the failure ledger CSV.
LEDGER_HEADER = "pid,status/error"

# Ingestion defaults: items per batch file, attempts per fetch, backoff base.
BATCH_SIZE = 1000
MAX_ATTEMPTS = 7
BACKOFF_BASE = 2.0
ID_LIMIT = 200000
