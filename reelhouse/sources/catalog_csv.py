"""CSV and TSV reading and writing of the catalogue export, lossless.

Values may hold the separator, double quotes, tabs, line breaks, leading and
trailing spaces and any Unicode. Quotes are doubled inside quoted values
(RFC 4180), white space is never trimmed, and records may span lines. An
empty value is written quoted (``""``) and a null unquoted, so both survive a
round trip. Each written part file starts with the header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reelhouse.schemas import FILM_SCHEMA

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

_WRITE = {
    **_COMMON,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "emptyValue": '""',
    "lineSep": "\n",
}

# A quoted empty value reads as this marker and is turned back into ''; an unquoted
# empty value stays null. No value of a catalogue is equal to it.
_EMPTY_MARK = "\u0000empty value\u0000"

# How one record is parsed, whether Spark or the caller cuts the file into records.
RECORD_OPTIONS = {
    **_COMMON,
    # Unset, this is the NUL character, which would then vanish from values with quotes.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "emptyValue": _EMPTY_MARK,
}

_READ = {
    **RECORD_OPTIONS,
    "multiLine": "true",
    # Columns are taken by position; the header line's names are not checked.
    "enforceSchema": "true",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` with a header line; values are quoted only when they need it.

    By default the folder must not exist yet, so nothing already there is removed.
    """
    df.write.mode(mode).options(**_WRITE).option("sep", sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType = FILM_SCHEMA, sep: str = ",") -> DataFrame:
    """Read a CSV written by :func:`write_csv` (or the export) with an explicit schema."""
    return without_marks(spark.read.options(**_READ).option("sep", sep).schema(schema).csv(path), schema)


def without_marks(raw: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` with markers turned back into empty values."""
    cols = [
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def convert_delimiter(spark: SparkSession, src: str, dst: str, from_sep: str = ",", to_sep: str = "\t",
                      schema: StructType = FILM_SCHEMA) -> DataFrame:
    """Rewrite a delimited table with another separator; returns the rewritten table."""
    write_csv(read_csv(spark, src, schema, from_sep), dst, to_sep)
    return read_csv(spark, dst, schema, to_sep)
