"""Reading the job's stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import (
    ATTEMPT_SCHEMA, BATCH_FILE_SCHEMA, FILM_SCHEMA, ID_LINE_SCHEMA, LEDGER_SCHEMA,
)
from reelhouse.session import allow_repeated_keys

# Explicit schemas for the tables whose layout the jobs depend on.
KNOWN_SCHEMAS = {
    "film_rows": FILM_SCHEMA,
    "product_id_lines": ID_LINE_SCHEMA,
    "fetch_attempts": ATTEMPT_SCHEMA,
    "batch_files": BATCH_FILE_SCHEMA,
    "failure_ledger": LEDGER_SCHEMA,
}

# Tables with a column of JSON text.
JSON_TABLES = {"fetch_attempts", "batch_files"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    if name in JSON_TABLES:
        allow_repeated_keys(spark)
    reader = spark.read
    schema = KNOWN_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
