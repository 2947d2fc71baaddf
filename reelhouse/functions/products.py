"""Product fields from JSON response bodies and stored batch items.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type
of every value. That lets the projection tell an integer id from a string or
a fraction, a JSON null from an absent key, and a number from a numeric
string, all inside the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold a JSON integer literal.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# Spark parses no longer text into a VARIANT.
MAX_JSON_BYTES = 128 * 1024 * 1024


def parse_json(col: Column) -> Column:
    """VARIANT of the text, or null when it is not exactly one JSON value.

    The text is parsed as the only element of an array, because the parser
    accepts anything after a complete value. Repeated keys are allowed if the
    session says so (see ``session.allow_repeated_keys``). A text too long to
    parse raises an error instead of passing for invalid.
    """
    elements = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    # The array makes the parsed value a variable, so it is parsed once.
    only = F.transform(F.array(elements), lambda v: F.when(
        F.variant_get(v, "$[1]", "variant").isNull(), F.variant_get(v, "$[0]", "variant")))[0]
    too_long = F.raise_error(F.concat(F.lit("JSON text too long to parse, bytes: "), F.octet_length(col)))
    return F.when(F.octet_length(col) > MAX_JSON_BYTES - 2, too_long).otherwise(only)


def variant_kind(v: Column) -> Column:
    """Top-level JSON type name (OBJECT, ARRAY, STRING, BIGINT, ...)."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


def is_json_object(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == F.lit("OBJECT"), F.lit(False))


def is_json_array(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == F.lit("ARRAY"), F.lit(False))


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def integer_field(v: Column, name: str) -> Column:
    """A JSON integer that fits a long; strings, fractions and nulls give null."""
    f = _field(v, name)
    return F.when(variant_kind(f).isin(*INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def string_field(v: Column, name: str) -> Column:
    """A JSON string; other types and nulls give null."""
    f = _field(v, name)
    return F.when(variant_kind(f) == F.lit("STRING"), F.try_variant_get(f, "$", "string"))


def number_field(v: Column, name: str) -> Column:
    """A JSON number as a double; strings, booleans and nulls give null."""
    f = _field(v, name)
    numeric = variant_kind(f).isin(*INTEGER_TYPES, "DECIMAL", "DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(f, "$", "double"))


def description_field(v: Column, absent_default: str | None = "") -> Column:
    """Description text: absent gives the default, JSON null gives null."""
    f = _field(v, "description")
    text = F.when(variant_kind(f) == F.lit("STRING"), F.try_variant_get(f, "$", "string"))
    if absent_default is None:
        return text
    return F.when(f.isNull(), F.lit(absent_default)).otherwise(text)


def image_urls(v: Column) -> Column:
    """Non-empty string ``base_url`` values of ``images`` in order, repeats kept.

    A missing, null or non-array ``images`` gives an empty array.
    """
    images = F.try_variant_get(v, "$.images", "array<variant>")
    urls = F.transform(images, lambda e: string_field(e, "base_url"))
    kept = F.filter(urls, lambda u: u.isNotNull() & (u != F.lit("")))
    return F.coalesce(kept, F.array().cast("array<string>"))


def product_struct(v: Column, absent_description: str | None = "") -> Column:
    """The six stored product fields of one JSON object."""
    return F.struct(
        integer_field(v, "id").alias("id"),
        string_field(v, "name").alias("name"),
        string_field(v, "url_key").alias("url_key"),
        number_field(v, "price").alias("price"),
        description_field(v, absent_description).alias("description"),
        image_urls(v).alias("images_url"),
    )
