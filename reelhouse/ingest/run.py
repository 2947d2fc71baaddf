"""A whole crawl run, and the restartable block-by-block ingest stream.

A run: parse the id list, drop ids already stored or in the ledger, fetch
each remaining id once per run (repeated lines are fetched once), retry in
rounds until every fetch is final, then store the OK products in batches
(topping up the open batch first), append 404 and FAIL fetches to the
ledger and write the run statistics.

The attempt table is the source of truth. Each retry round of a run writes
its own partition (``run_id=<r>/round=<n>``) with dynamic overwrite, and
attempt ids are a hash of (fetch_id, attempt), so a repeated round or task
replaces its output instead of duplicating it. Ledger rows and run
statistics are written per run the same way, so replaying a run after a
crash leaves no duplicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from reelhouse.functions.ids import line_id
from reelhouse.functions.text import DEFAULT_URL_TEMPLATE, batch_name
from reelhouse.ingest.fetch import Transport, fetch_round
from reelhouse.operators import batches as bops
from reelhouse.operators import outcomes as oops
from reelhouse.operators.ordering import with_sequence
from reelhouse.schemas import ATTEMPT_COLUMNS, ATTEMPT_SCHEMA, BACKOFF_BASE, BATCH_SIZE, ID_LIMIT, MAX_ATTEMPTS
from reelhouse.session import materialize, work_dir
from reelhouse.sources.batch_store import read_batch_store, read_ledger, write_batches, write_ledger_rows
from reelhouse.sources.text_lines import id_scan

# Files in which each block's part of a table is stored, so that several tasks can read it.
BLOCK_FILES = 8


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_attempts(spark: SparkSession, attempts_dir: str, number: int | None = None) -> DataFrame:
    """The attempt table of the runs written below ``attempts_dir``, or only round ``number`` of it."""
    schema = StructType(list(ATTEMPT_SCHEMA.fields)).add("round", IntegerType())
    try:
        rows = spark.read.schema(schema).parquet(attempts_dir)
        return (rows if number is None else rows.where(F.col("round") == number)).select(*ATTEMPT_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], ATTEMPT_SCHEMA)


def last_round(spark: SparkSession, attempts_dir: str, runs: list[int]) -> int | None:
    """The highest round that any of ``runs`` has stored, None if none has."""
    try:
        stored = spark.read.schema("run_id long, round int").parquet(attempts_dir)
    except AnalysisException:
        return None
    return stored.where(F.col("run_id").isin(runs)).agg(F.max("round")).first()[0]


def next_requests(fetches: DataFrame, attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS,
                  base: float = BACKOFF_BASE, wait_scale: float = 1.0) -> DataFrame:
    """Requests for every fetch that is not final: its next attempt and earliest start.

    Fetches without attempts start with attempt 1 at once; the others wait as
    the retry schedule says after their latest recorded attempt, a jittered
    wait taking a deterministic point of its interval from the fetch id.
    """
    settled = oops.settle_fetches(attempts, max_attempts).select(
        "fetch_id", "status", "last_attempt", "last_wait_code", "last_header_secs", "last_recorded_at")
    joined = fetches.join(settled, "fetch_id", "left").where(F.col("status").isNull())
    fresh = joined.where(F.col("last_attempt").isNull())
    return first_requests(fresh).unionByName(_repeated(joined, max_attempts, base, wait_scale))


def first_requests(fetches: DataFrame) -> DataFrame:
    """The request for attempt 1 of every fetch, to be sent at once."""
    return fetches.select("run_id", "fetch_id", "pid", F.lit(1).alias("attempt"),
                          F.lit(None).cast("timestamp_ntz").alias("not_before"))


def _repeated(fetches: DataFrame, max_attempts: int, base: float, wait_scale: float) -> DataFrame:
    """The next request of each undecided fetch, from its ``last_`` columns."""
    a = F.col("last_attempt")
    wait_min, wait_max = oops.wait_interval(a, F.col("last_wait_code"), F.col("last_header_secs"), base)
    jitter = (F.abs(F.xxhash64("fetch_id", a)) % 1000) / F.lit(1000.0)
    wait = (wait_min + (wait_max - wait_min) * jitter) * F.lit(wait_scale)
    start = F.col("last_recorded_at") + F.make_dt_interval(secs=wait.cast("decimal(18,6)"))
    return fetches.where(a < max_attempts).select(
        "run_id", "fetch_id", "pid", (a + 1).cast("int").alias("attempt"), start.alias("not_before"))


def requests_after(answers: DataFrame, max_attempts: int = MAX_ATTEMPTS, base: float = BACKOFF_BASE,
                   wait_scale: float = 1.0) -> DataFrame:
    """What ``next_requests`` gives for fetches whose latest attempts are ``answers``, without their earlier ones."""
    open_ones = oops.attempt_view(answers).where(~F.col("kind").isin(oops.OK, oops.NOT_FOUND))
    return _repeated(open_ones.select(
        "run_id", "fetch_id", "pid", F.col("attempt").alias("last_attempt"), F.col("wait_code").alias("last_wait_code"),
        F.col("header_secs").alias("last_header_secs"), F.col("recorded_at").alias("last_recorded_at")),
        max_attempts, base, wait_scale)


def settle_in_rounds(fetches: DataFrame, transport: Callable[[], Transport], attempts_dir: str,
                     url_template: str = DEFAULT_URL_TEMPLATE, concurrency: int = 50,
                     max_attempts: int = MAX_ATTEMPTS, base: float = BACKOFF_BASE,
                     side: DataFrame | None = None, wait_scale: float = 1.0) -> DataFrame:
    """Fetch rounds over ``(run_id, fetch_id, pid)`` until every fetch is final.

    Each round writes partition ``round=<n>`` of the attempt table, numbered on
    from the highest round these runs have stored, so that a run started again
    after a crash keeps its answers. ``side`` optionally adds columns to the
    requests (joined on pid and attempt) for the transport to use; requests
    without a row there are not sent and stay pending. ``wait_scale`` scales the
    retry waits (0 replays recorded answers without waiting). Returns the
    attempt table.
    """
    spark = fetches.sparkSession
    fetches = fetches.select("run_id", "fetch_id", "pid")
    runs = [r.run_id for r in fetches.select("run_id").distinct().collect()]  # one value per run
    done = last_round(spark, attempts_dir, runs)
    own = F.col("run_id").isin(runs)
    if done is None:
        todo = first_requests(fetches)
    else:
        todo = next_requests(fetches, read_attempts(spark, attempts_dir).where(own), max_attempts, base, wait_scale)
    for n in range((done or 0) + 1, (done or 0) + max_attempts + 1):
        if side is not None:
            todo = todo.join(side, ["pid", "attempt"])
        got = fetch_round(todo, transport, url_template, concurrency).withColumn("round", F.lit(n))
        (got.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id", "round").parquet(attempts_dir))
        answers = read_attempts(spark, attempts_dir, n).where(own)
        if answers.isEmpty():
            break
        # Only fetches of this round can need another one.
        todo = requests_after(answers, max_attempts, base, wait_scale)
    return read_attempts(spark, attempts_dir)


def plan_fetches(lines: DataFrame, completed: DataFrame, run_id: int) -> DataFrame:
    """One fetch per distinct pending id of the id list, with a deterministic fetch_id."""
    # Distinct first: map-side combine collapses a repeated id before the join's shuffle.
    ids = lines.select(line_id(F.col("line")).alias("pid")).where(F.col("pid").isNotNull()).distinct()
    pending = ids.join(completed.select("pid"), "pid", "left_anti")
    return pending.select(F.lit(run_id).cast("long").alias("run_id"),
                          F.abs(F.xxhash64(F.lit(run_id), "pid")).alias("fetch_id"), "pid")


def store_products(spark: SparkSession, attempts: DataFrame, batch_files: DataFrame, ledger: DataFrame,
                   store_dir: str, batch_size: int = BATCH_SIZE, run_id: int | None = None,
                   placements_dir: str | None = None, completed: DataFrame | None = None,
                   settled: DataFrame | None = None) -> DataFrame:
    """Place new OK products after the stored batches and write the touched batch files.

    With ``run_id`` the files are written as that run's version of the store, and the
    batch of every placed id as its version of ``placements_dir``. ``completed`` are the
    ids finished before and ``settled`` the settled attempts, if the caller has them already.
    """
    if completed is None:
        completed = bops.completed_ids(batch_files, ledger)
    rp = bops.resume_point(batch_files, batch_size).first()
    # Stored, so that fetches are settled and bodies parsed once for both uses.
    fields = materialize(oops.extract_products(attempts, settled=settled), "ok_products")
    ok = fields.select("fetch_id", "pid")
    placed = bops.place_in_batches(bops.new_products(ok, completed), [F.col("pid")], rp.next_batch, rp.fill,
                                   batch_size)
    if placements_dir is not None:
        (placed.select("pid", "batch", F.lit(run_id).cast("long").alias("run_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(placements_dir))
    fields = fields.select("fetch_id", "id", "name", "url_key", "price", "description", "images_url")
    obj = F.struct("id", "name", "url_key", "price", "description", "images_url")
    items = placed.join(fields, "fetch_id").withColumn("json", F.to_json(obj, {"ignoreNullFields": "false"}))
    per_batch = items.groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("position", "json"))).alias("items"),
                                           F.count(F.lit(1)).alias("new_items"))
    old = F.array().cast("array<string>")
    if rp.open_file is not None:
        open_row = (bops.batch_file_view(batch_files).where(F.col("file_name") == rp.open_file)
                    .select(F.transform("_items", lambda e: F.to_json(e)).alias("old"))
                    .withColumn("batch", F.lit(rp.next_batch)))
        per_batch = per_batch.join(open_row, "batch", "left")
        old = F.coalesce(F.col("old"), old)
    content = F.concat(F.lit("["), F.array_join(F.concat(old, F.col("items.json")), ","), F.lit("]"))
    written = per_batch.select("batch", batch_name(F.col("batch")).alias("file_name"), content.alias("content"),
                               "new_items", F.lit(run_id).cast("long").alias("run_id"))
    written = materialize(written, "touched_batches")
    write_batches(written, store_dir, "run_id" if run_id is not None else None)
    return written.select("batch", "file_name", "new_items")


def fetch_run(spark: SparkSession, lines: DataFrame, completed: DataFrame, transport: Callable[[], Transport],
              out_dir: str, run_id: int, **options: object) -> None:
    """The first half of a run: fetch what ``lines`` lists beyond ``completed``; ``options`` go to ``settle_in_rounds``."""
    fetches = materialize(plan_fetches(lines, completed, run_id), "planned_fetches")
    settle_in_rounds(fetches, transport, f"{out_dir}/attempts", **options)


def finish_run(spark: SparkSession, batch_files: DataFrame, ledger: DataFrame, completed: DataFrame, out_dir: str,
               run_id: int, started: dt.datetime, batch_size: int = BATCH_SIZE, keep_stats: bool = False,
               n_completed: int | None = None) -> DataFrame:
    """The second half of a run: store products, ledger rows and statistics from its attempts.

    ``completed`` must hold the finished ids among those of the run; ``n_completed`` is the
    number of all finished ids, if there are more.
    """
    attempts = read_attempts(spark, f"{out_dir}/attempts").where(F.col("run_id") == run_id)
    settled = materialize(oops.settle_fetches(attempts, keep=oops.ANSWER_COLUMNS), "settled_fetches")
    store_products(spark, attempts, batch_files, ledger, f"{out_dir}/store", batch_size, run_id, f"{out_dir}/placements",
                   completed, settled)
    failed = (oops.resolve_outcomes(attempts, settled=settled).where(F.col("status") != "OK")
              .select("pid", "status", F.lit(run_id).cast("long").alias("run_id")))
    write_ledger_rows(failed, f"{out_dir}/ledger", "run_id")
    finished = _now()
    if n_completed is None:
        n_completed = completed.count()
    stats = oops.fetch_statuses(attempts, settled=settled).agg(
        F.count(F.lit(1)).alias("to_process"),
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.count_if(F.col("status").startswith("FAIL (")).alias("fail"),
        F.count_if(F.col("status") == "404").alias("not_found"),
        F.count_if(F.col("status") == oops.PENDING).alias("pending"),
    ).select(F.lit(n_completed).cast("long").alias("completed_on_start"), "to_process",
             F.lit((finished - started).total_seconds()).alias("seconds"), "ok", "fail", "not_found", "pending",
             F.lit(run_id).cast("long").alias("run_id"))
    anew = not keep_stats
    if anew:
        rp = bops.resume_point(batch_files, batch_size).first()
        anew = rp.next_batch == 1 and rp.fill == 0
    (stats.write.mode("overwrite").option("partitionOverwriteMode", "static" if anew else "dynamic")
     .partitionBy("run_id").parquet(f"{out_dir}/run_stats"))
    return spark.read.parquet(f"{out_dir}/run_stats").where(F.col("run_id") == run_id).select(
        "run_id", "completed_on_start", "to_process", "seconds", "ok", "fail", "not_found", "pending")


def run_crawl(spark: SparkSession, lines: DataFrame, batch_files: DataFrame, ledger: DataFrame,
              transport: Callable[[], Transport], out_dir: str, run_id: int,
              url_template: str = DEFAULT_URL_TEMPLATE, concurrency: int = 50,
              max_attempts: int = MAX_ATTEMPTS, batch_size: int = BATCH_SIZE,
              side: DataFrame | None = None, wait_scale: float = 1.0, keep_stats: bool = False) -> DataFrame:
    """One whole crawl run; returns its statistics row.

    Writes below ``out_dir``: ``attempts`` (the attempt table), ``store``
    (touched batch files, versioned by run), ``placements`` (the batch of each stored id), ``ledger`` (404 and FAIL rows,
    by run) and ``run_stats``. The stats table is overwritten by a first run
    (no stored batches yet) and extended by later ones; with ``keep_stats`` it is
    always extended, as a crawl in several blocks needs.
    ``batch_files`` and ``ledger`` must describe the state before this run, so that a replayed
    run computes the same placement and rewrites the same files.
    """
    started = _now()
    completed = materialize(bops.completed_ids(batch_files, ledger), "completed_ids")
    fetch_run(spark, lines, completed, transport, out_dir, run_id, url_template=url_template, concurrency=concurrency,
              max_attempts=max_attempts, side=side, wait_scale=wait_scale)
    return finish_run(spark, batch_files, ledger, completed, out_dir, run_id, started, batch_size, keep_stats)


def state_before(spark: SparkSession, batch_files: DataFrame, ledger: DataFrame, out_dir: str,
                 run_id: int) -> tuple[DataFrame, DataFrame]:
    """Stored batches and ledger as they were before ``run_id``: the base tables
    overlaid with what earlier runs wrote below ``out_dir``."""
    written = read_batch_store(spark, f"{out_dir}/store", "run_id", before=run_id)
    files = batch_files.join(written.select("file_name"), "file_name", "left_anti").unionByName(written)
    earlier = read_ledger(spark, f"{out_dir}/ledger", "run_id", before=run_id)
    rows = ledger.select("row_no", "pid", "status").unionByName(
        earlier.select(F.lit(None).cast("long").alias("row_no"), "pid", "status"))
    return files, rows


def id_blocks(spark: SparkSession, path: str, block_size: int = ID_LIMIT) -> DataFrame:
    """``pid`` and ``block`` of every distinct usable id of the file at ``path``, and the ``last_block``.

    ``block_size`` usable ids in a row, repeated ones included, form a block, numbered
    from 1. An id belongs to the block of its first line.
    """
    # Stored, so that each line is parsed once; numbering reads its rows several times.
    placed = with_sequence(materialize(id_scan(spark, path), "usable-ids"), ["line_no"], "place")
    ids = materialize(placed.groupBy("pid").agg(F.min("place").alias("place"), F.max("place").alias("again")), "listed-ids")
    last = ids.agg(F.max("again")).first()[0] or 0
    return ids.select("pid", (F.floor((F.col("place") - 1) / block_size) + 1).cast("int").alias("block"),
                      F.lit(-(-last // block_size)).alias("last_block"))


def by_block(table: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The rows of ``table`` for the listed ids, with their ``block``, stored in one folder per block.

    So a block's rows are found without reading those of the others.
    """
    rows = table.join(ids.select("pid", "block"), "pid")
    path = work_dir(table.sparkSession, name)
    (rows.repartition("block", F.pmod(F.xxhash64("pid"), F.lit(BLOCK_FILES)))
     .write.partitionBy("block").parquet(path))
    return table.sparkSession.read.schema(rows.schema).parquet(path)


def crawl_id_file(spark: SparkSession, path: str, batch_files: DataFrame, ledger: DataFrame,
                  transport: Callable[[], Transport], out_dir: str, block_size: int = ID_LIMIT,
                  batch_size: int = BATCH_SIZE, side: DataFrame | None = None, **options: object) -> DataFrame:
    """Crawl the id-list file at ``path`` in blocks of ``block_size`` usable ids; returns every run's statistics.

    Block n, in file order, is run n. Every id is fetched in the block of its first
    line only, so the block size never changes what becomes of it. Blocks with
    statistics are finished and are skipped when a stopped crawl is started anew, and
    the block at which it stopped keeps the answers it has. While a block is fetched, the products of the block before it
    are stored. ``side`` and ``options`` go to ``settle_in_rounds``, each block with its own part of ``side``. The file and the block size must stay the same between starts. A
    file without usable ids gives no runs.
    """
    ids = id_blocks(spark, path, block_size)
    completed = materialize(bops.completed_ids(batch_files, ledger), "completed_ids")
    n_completed = completed.count()
    completed = by_block(completed, ids, "completed_by_block")
    if side is not None:
        side = by_block(side, ids, "side_by_block")
    lines = ids.select(F.lit(None).cast("long").alias("line_no"), F.col("pid").cast("string").alias("line"), "block")
    stats_dir = f"{out_dir}/run_stats"

    def stats() -> DataFrame:
        try:
            return spark.read.parquet(stats_dir)
        except AnalysisException:
            return spark.createDataFrame([], "completed_on_start long, to_process long, seconds double, ok long, fail long, "
                                             "not_found long, pending long, run_id long")

    done, finished = stats().agg(F.coalesce(F.max("run_id"), F.lit(0)), F.coalesce(
        F.sum(F.col("ok") + F.col("fail") + F.col("not_found")), F.lit(0))).first()

    def part(table: DataFrame, run_id: int) -> DataFrame:
        return table.where(F.col("block") == run_id).drop("block")

    def finish(run_id: int, started: dt.datetime, n_completed: int) -> int:
        """Store what the block's fetches brought; the number of finished ids afterwards."""
        files, _ = state_before(spark, batch_files, ledger, out_dir, run_id)
        last = materialize(bops.highest_batch(files), "highest_batch")
        row = finish_run(spark, last, ledger, part(completed, run_id), out_dir, run_id, started, batch_size,
                         keep_stats=True, n_completed=n_completed).first()
        return n_completed + row.ok + row.fail + row.not_found

    n_completed += finished
    with ThreadPoolExecutor(1) as behind:
        storing = None
        for run_id in range(done + 1, (ids.agg(F.max("last_block")).first()[0] or 0) + 1):
            started = _now()
            fetch_run(spark, part(lines, run_id), part(completed, run_id), transport, out_dir, run_id,
                      side=None if side is None else part(side, run_id), **options)
            if storing is not None:
                n_completed = storing.result()  # an error there ends the crawl here
            storing = behind.submit(finish, run_id, started, n_completed)
        if storing is not None:
            storing.result()
    return stats()


def crawled_ids(spark: SparkSession, path: str, batch_files: DataFrame, ledger: DataFrame, out_dir: str,
                block_size: int = ID_LIMIT) -> DataFrame:
    """What became of every id that ``crawl_id_file`` had to fetch: ``pid``, ``block``, ``status`` and ``batch``.

    ``status`` is PENDING for an id without a final answer; ``batch`` is null unless the id's product is stored.
    """
    todo = id_blocks(spark, path, block_size).join(bops.completed_ids(batch_files, ledger), "pid", "left_anti")
    status = oops.fetch_statuses(read_attempts(spark, f"{out_dir}/attempts")).select("pid", "status")
    try:
        placed = spark.read.parquet(f"{out_dir}/placements").select("pid", "batch")
    except AnalysisException:
        placed = spark.createDataFrame([], "pid long, batch int")
    return todo.join(status, "pid", "left").join(placed, "pid", "left").select(
        "pid", "block", F.coalesce("status", F.lit(oops.PENDING)).alias("status"), "batch")
