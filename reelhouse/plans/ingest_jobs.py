"""Ingestion jobs over the crawl's stored tables in ``data_dir``.

Inputs: the id list (``product_id_lines``), the attempt log
(``fetch_attempts``), the stored batches (``batch_files``), the failure
ledger (``failure_ledger``) and the run log (``crawl_runs``). Jobs that
publish files write below a fresh folder of the shared checkpoint location.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.ids import line_id
from reelhouse.functions.text import report_line, request_url
from reelhouse.operators import batches as bops
from reelhouse.operators import catalog_table as ptable
from reelhouse.operators import compaction, price_history
from reelhouse.operators import outcomes as oops
from reelhouse.operators import runs as rops
from reelhouse.operators import sketches
from reelhouse.operators.ordering import first_in_order
from reelhouse.schemas import ATTEMPT_COLUMNS, BATCH_SIZE, ID_LIMIT
from reelhouse.session import materialize, work_dir
from reelhouse.ingest.run import store_products
from reelhouse.sources.batch_store import append_ledger, read_batch_store, write_batches
from reelhouse.sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Id list ---------------------------------------------------------------------------------------

def parse_id_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, pid)`` for every line with a usable id (null pid otherwise)."""
    return lines.select("line_no", line_id(F.col("line")).alias("pid"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, pid)`` of the lines with a usable id."""
    return parse_id_lines(lines).where(F.col("pid").isNotNull())


def valid_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ids in line order; logs how many lines were rejected."""
    parsed = parse_id_lines(_t(spark, data_dir, "product_id_lines"))
    rejected = parsed.where(F.col("pid").isNull()).count()
    log.info("valid_product_ids: %d lines rejected", rejected)
    return parsed.where(F.col("pid").isNotNull())


def id_block(spark: SparkSession, data_dir: str, offset: int = 0, limit: int = ID_LIMIT) -> DataFrame:
    """Valid ids from line ``offset`` on, the first ``limit`` of them in line order."""
    lines = _t(spark, data_dir, "product_id_lines").where(F.col("line_no") >= offset)
    return first_in_order(valid_lines(lines), "line_no", limit)


def _completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return bops.completed_ids(_t(spark, data_dir, "batch_files"), _t(spark, data_dir, "failure_ledger"))


def pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid id lines whose id is neither stored nor in the ledger, repeats kept."""
    lines = valid_lines(_t(spark, data_dir, "product_id_lines"))
    return lines.join(_completed(spark, data_dir).select("pid"), "pid", "left_anti").select("line_no", "pid")


def request_urls(spark: SparkSession, data_dir: str, template: str | None = None) -> DataFrame:
    """The request URL of every pending id line (template with {} replaced by the id)."""
    p = pending_ids(spark, data_dir)
    url = request_url(F.col("pid")) if template is None else request_url(F.col("pid"), template)
    return p.select("line_no", "pid", url.alias("url"))


# Stored state ----------------------------------------------------------------------------------

def completed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finished id: stored in a readable batch file, in the ledger, or both."""
    return _completed(spark, data_dir)


def completed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct finished ids."""
    return _completed(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def stored_products_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Items of every readable batch file; unreadable files are listed in a side table and logged."""
    files = _t(spark, data_dir, "batch_files")
    out = out_dir or work_dir(spark, "stored_products_scan")
    bops.unreadable_files(files).write.mode("errorifexists").parquet(f"{out}/unreadable")
    bad = spark.read.parquet(f"{out}/unreadable")
    log.info("stored_products_scan: %d unreadable batch files, listed in %s/unreadable", bad.count(), out)
    return bops.stored_items(files).select(
        "file_name", "batch", "position", "id", "name", "url_key", "price", "description", "images_url")


def failure_ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose untrimmed pid is a plain number, pid as a long."""
    return bops.ledger_rows(_t(spark, data_dir, "failure_ledger"))


def resume_point_row(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE):
    """The resume point as a single driver-side row (three small integers and a name)."""
    return bops.resume_point(_t(spark, data_dir, "batch_files"), batch_size).first()


def resume_point(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Where the next run writes: the open batch and its fill, or the next batch; unreadable files."""
    return bops.resume_point(_t(spark, data_dir, "batch_files"), batch_size).select(
        "next_batch", "fill", "unreadable")


def sealed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored ids outside the open batch's file."""
    rp = resume_point_row(spark, data_dir)
    return bops.sealed_ids(_t(spark, data_dir, "batch_files"), rp.open_file)


def batch_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored file name with its batch number and canonical name."""
    return bops.batch_file_index(_t(spark, data_dir, "batch_files"))


def duplicate_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored in several items, with their count and batch numbers."""
    return bops.duplicate_stored_products(_t(spark, data_dir, "batch_files"))


def stored_ledger_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids both stored and counted in the ledger, with their ledger statuses."""
    return bops.stored_ledger_conflicts(_t(spark, data_dir, "batch_files"), _t(spark, data_dir, "failure_ledger"))


def batch_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between the writes of consecutive stored batches."""
    return bops.batch_elapsed(_t(spark, data_dir, "batch_files"))


def run_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width report lines of the readable stored batches."""
    files = _t(spark, data_dir, "batch_files")
    counted = bops.counted_batches(files).where("readable").select("batch", "n_items")
    secs = bops.batch_elapsed(files).select("batch", "seconds")
    joined = counted.join(secs, "batch", "left")
    return joined.select("batch", report_line(F.col("batch"), F.col("n_items"), F.col("n_items"),
                                              F.col("seconds")).alias("line"))


# Outcomes --------------------------------------------------------------------------------------

def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "fetch_attempts")


def resolve_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final status (OK, 404, FAIL (<class>)) per finished fetch."""
    return oops.resolve_outcomes(_attempts(spark, data_dir))


def status_breakdown_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches per (run, status label), pending ones as PENDING."""
    return oops.status_breakdown(_attempts(spark, data_dir))


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six product fields of every OK fetch, from its deciding body."""
    return oops.extract_products(_attempts(spark, data_dir)).select(
        "fetch_id", "pid", "id", "name", "url_key", "price", "description", "images_url")


def route_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route finished fetches: OK products to a product table, 404 and FAIL rows to the ledger."""
    out = out_dir or work_dir(spark, "route_outcomes")
    attempts = _attempts(spark, data_dir)
    routed = materialize(oops.route_outcomes(oops.resolve_outcomes(attempts)), "route_outcomes_rows")
    products = oops.extract_products(attempts).join(
        routed.where(F.col("destination") == "products").select("fetch_id"), "fetch_id", "left_semi")
    products.write.mode("errorifexists").parquet(f"{out}/products")
    append_ledger(routed.where(F.col("destination") == "ledger").select("pid", "status"), f"{out}/ledger")
    return routed


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next attempt and wait interval of every pending fetch."""
    return oops.retry_schedule(_attempts(spark, data_dir))


def attempt_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per attempt_id as the table of record and return it."""
    out = out_dir or work_dir(spark, "attempt_dedup")
    _attempts(spark, data_dir).dropDuplicates(["attempt_id"]).select(*ATTEMPT_COLUMNS) \
        .write.mode("errorifexists").parquet(f"{out}/attempts")
    return spark.read.parquet(f"{out}/attempts")


def attempts_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested product: fetches, distinct attempts, outcomes and throttled attempts."""
    return rops.attempts_per_product(_attempts(spark, data_dir))


def append_failure_ledger(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Append every 404 and FAIL fetch to a ledger folder; returns the appended rows.

    Without ``ledger_dir`` a fresh ledger is started from the stored ledger rows.
    """
    rows = oops.resolve_outcomes(_attempts(spark, data_dir)).where(
        (F.col("status") == "404") | F.col("status").startswith("FAIL (")).select("fetch_id", "pid", "status")
    rows = materialize(rows, "append_failure_ledger_rows")
    if ledger_dir is None:
        ledger_dir = f"{work_dir(spark, 'append_failure_ledger')}/ledger"
        append_ledger(_t(spark, data_dir, "failure_ledger").select("pid", "status"), ledger_dir)
    append_ledger(rows.select("pid", "status"), ledger_dir)
    return rows


# Batches ---------------------------------------------------------------------------------------

def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """All OK fetches, ordered by pid then fetch_id, cut into batches from 1."""
    ok = oops.resolve_outcomes(_attempts(spark, data_dir)).where(F.col("status") == "OK").select("fetch_id", "pid")
    placed = bops.place_in_batches(ok, [F.col("pid"), F.col("fetch_id")], 1, 0, batch_size)
    return placed.select("fetch_id", "pid", "batch", "position")


def top_up_placement(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE):
    """New products placed after the stored batches, with the resume point used."""
    files = _t(spark, data_dir, "batch_files")
    rp = bops.resume_point(files, batch_size).first()
    completed = bops.completed_ids(files, _t(spark, data_dir, "failure_ledger"))
    ok = oops.resolve_outcomes(_attempts(spark, data_dir)).where(F.col("status") == "OK").select("fetch_id", "pid")
    fresh = bops.new_products(ok, completed)
    placed = bops.place_in_batches(fresh, [F.col("pid")], rp.next_batch, rp.fill, batch_size)
    return placed.select("fetch_id", "pid", "batch", "position"), rp


def top_up_batches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """New products placed into the open batch first, then further batches."""
    return top_up_placement(spark, data_dir, batch_size)[0]


def batch_stats(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per touched batch: items afterwards and new items of this session."""
    placed, rp = top_up_placement(spark, data_dir, batch_size)
    return rops.batch_stats(placed, rp.next_batch, rp.fill)


def write_product_batches(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                          batch_size: int = BATCH_SIZE) -> DataFrame:
    """Write every touched batch as one JSON array file; the open batch keeps its old items first.

    Returns, per touched batch, its file name, the element count of the file
    as written (read back from the store) and the number of new items.
    """
    store = store_dir or f"{work_dir(spark, 'write_product_batches')}/store"
    written = store_products(spark, _attempts(spark, data_dir), _t(spark, data_dir, "batch_files"),
                             _t(spark, data_dir, "failure_ledger"), store, batch_size)
    back = read_batch_store(spark, store).select(
        "file_name", F.size(F.try_variant_get(F.try_parse_json("content"), "$", "array<variant>")).alias("items"))
    return (written.join(back, "file_name")
            .select("batch", "file_name", F.col("items").cast("int").alias("items"),
                    F.col("new_items").cast("int").alias("new_items")))


def replay_runs_batches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch placement from applying the recorded runs in start order to the stored state."""
    files = _t(spark, data_dir, "batch_files")
    rp = bops.resume_point(files, batch_size).first()
    return rops.replay_runs(_t(spark, data_dir, "crawl_runs"), _attempts(spark, data_dir), files,
                            _t(spark, data_dir, "failure_ledger"), rp.next_batch, rp.fill, batch_size)


def product_catalog_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge stored and newly fetched products into the keyed product table; newest version wins.

    Updates existing ids and inserts new ones; only the parts of the table that
    change are rewritten, and a rerun with the same input writes nothing.
    """
    table = table_dir or f"{work_dir(spark, 'product_catalog_upsert')}/products"
    candidates = ptable.stored_candidates(bops.stored_items(_t(spark, data_dir, "batch_files"))).unionByName(
        ptable.new_candidates(oops.extract_products(_attempts(spark, data_dir))))
    merged = ptable.merge_products(spark, table, candidates)
    return merged.select(*ptable.PRODUCT_COLUMNS, "source")


def product_price_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the periods in which each product's price stayed the same, over all crawls."""
    out = out_dir or work_dir(spark, "product_price_history")
    seen = price_history.price_observations(_t(spark, data_dir, "batch_files"), _attempts(spark, data_dir))
    price_history.price_periods(seen).write.mode("errorifexists").parquet(f"{out}/price_history")
    return spark.read.parquet(f"{out}/price_history")


def compact_store(spark: SparkSession, files: DataFrame, out: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Rewrite ``files`` as a new store below ``out`` and return its items as read back.

    Also writes the names of unreadable files (``unreadable``) and every dropped
    item with its place and reason (``dropped``). The old files are only read.
    """
    bops.unreadable_files(files).write.mode("errorifexists").parquet(f"{out}/unreadable")
    items = materialize(compaction.judged_items(files), "judged-items")
    items.where(F.col("reason").isNotNull()).select("file_name", "position", "id", "reason").write.mode(
        "errorifexists").parquet(f"{out}/dropped")
    write_batches(compaction.packed(items.where(F.col("reason").isNull()), batch_size), f"{out}/store")
    return bops.stored_items(read_batch_store(spark, f"{out}/store")).select(*ptable.PRODUCT_COLUMNS, "batch", "position")


def compact_product_store(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          batch_size: int = BATCH_SIZE) -> DataFrame:
    """Write the stored products anew, each once and in full batches; list what was left out and why."""
    return compact_store(spark, _t(spark, data_dir, "batch_files"), out_dir or work_dir(spark, "compact_product_store"), batch_size)


# Runs ------------------------------------------------------------------------------------------

def run_summary(spark: SparkSession, data_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Per-run statistics, written as a table: overwritten on a first run, appended on a resumed one."""
    files = _t(spark, data_dir, "batch_files")
    summary = rops.run_summary(_t(spark, data_dir, "crawl_runs"), _attempts(spark, data_dir), files,
                               _t(spark, data_dir, "failure_ledger"))
    rp = bops.resume_point(files).first()
    resumed = rp.next_batch > 1 or rp.fill > 0
    target = stats_dir or f"{work_dir(spark, 'run_summary')}/run_stats"
    summary.write.mode("append" if resumed else "overwrite").parquet(target)
    return spark.read.parquet(target)


def pending_after_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid id lines whose id no stored state or recorded fetch has finished."""
    return rops.pending_after_all_runs(valid_lines(_t(spark, data_dir, "product_id_lines")),
                                       _attempts(spark, data_dir), _t(spark, data_dir, "batch_files"),
                                       _t(spark, data_dir, "failure_ledger"))


# Sketches --------------------------------------------------------------------------------------

def approx_distinct_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct requested product ids."""
    return sketches.approx_distinct(_attempts(spark, data_dir), "pid", "distinct_pids")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail percentiles of newly fetched product prices."""
    prices = oops.extract_products(_attempts(spark, data_dir)).select("price")
    return sketches.approx_quantiles(prices, "price", [0.5, 0.9, 0.99])


def transient_failures_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger ids failed only for transient reasons and not stored, to fetch again."""
    return bops.transient_failures_to_retry(_t(spark, data_dir, "batch_files"), _t(spark, data_dir, "failure_ledger"))


def fetch_latency_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and final status: attempts and approximate p50/p90/p99 request latency in seconds."""
    return rops.fetch_latency_by_status(_attempts(spark, data_dir))
