"""Names, labels and report text used by the ingestion job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch files are named products_NNN.json, the number zero-padded to three digits.
BATCH_PREFIX = "products_"
BATCH_SUFFIX = ".json"

# Default product API endpoint; {} is replaced by the product id.
DEFAULT_URL_TEMPLATE = "https://api.shop.example/product-detail/api/v1/products/{}"


def is_batch_file(name: Column) -> Column:
    """File names of the form products_*.json."""
    return F.coalesce(name.rlike(r"^products_.*\.json\z"), F.lit(False))


def batch_number(name: Column) -> Column:
    """Digits between the last '_' and the final '.json' as an int, else null."""
    suffix = F.regexp_extract(name, r"_([^_]*)\.json\z", 1)
    digits = F.coalesce(suffix.rlike(r"^[0-9]+\z"), F.lit(False)) & name.rlike(r"_[^_]*\.json\z")
    return F.when(digits, suffix.try_cast("int"))


def batch_index(name: Column) -> Column:
    """Batch number of a products_*.json file name, else null."""
    return F.when(is_batch_file(name), batch_number(name))


def batch_name(batch: Column) -> Column:
    """products_ + the batch number zero-padded to at least three digits + .json."""
    return F.when(batch.isNotNull(), F.format_string("products_%03d.json", batch))


def failure_label(error_class: Column) -> Column:
    """``FAIL (<class>)``, with ``Unknown`` when no exception class was seen."""
    return F.concat(F.lit("FAIL ("), F.coalesce(error_class, F.lit("Unknown")), F.lit(")"))


def request_url(pid: Column, template: str = DEFAULT_URL_TEMPLATE) -> Column:
    """The template with ``{}`` replaced by the decimal id."""
    head, _, tail = template.partition("{}")
    return F.concat(F.lit(head), pid.cast("string"), F.lit(tail))


def report_line(batch: Column, ok_total: Column, ok_new: Column, seconds: Column) -> Column:
    """One fixed-width line of the per-batch crawl report.

    Columns are left-aligned in widths 5, 10, 10 and 10; seconds print with two
    decimals and a trailing 's', or 'n/a'. Longer values are never cut.
    """
    t = F.when(seconds.isNull(), F.lit("n/a")).otherwise(F.format_string("%.2fs", seconds))
    return F.format_string("| %-5s | %-10s | %-10s | %-10s |", batch.cast("string"),
                           ok_total.cast("string"), ok_new.cast("string"), t)
