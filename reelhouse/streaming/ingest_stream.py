"""Restartable crawl of an id list that arrives as files: one run per micro-batch.

Each micro-batch of id lines is a block. The block is crawled as run
``batch_id + 1`` against the state left by the earlier blocks (the base
tables overlaid with the batch files and ledger rows the earlier runs
wrote). Because every output of a run is written as that run's own version,
a micro-batch replayed after a crash recomputes the same run and replaces
its files, so no product or ledger row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.text import DEFAULT_URL_TEMPLATE
from reelhouse.ingest.fetch import Transport
from reelhouse.ingest.run import run_crawl, state_before


def ingest_blocks(lines: DataFrame, batch_files: DataFrame, ledger: DataFrame,
                  transport: Callable[[], Transport], out_dir: str, checkpoint_dir: str,
                  url_template: str = DEFAULT_URL_TEMPLATE, concurrency: int = 50,
                  side: DataFrame | None = None, wait_scale: float = 1.0,
                  available_now: bool = True) -> StreamingQuery:
    """Start the block-by-block crawl over a stream of ``(line_no, line)`` rows."""
    def sink(block: DataFrame, batch_id: int) -> None:
        spark = block.sparkSession
        run_id = batch_id + 1
        files, rows = state_before(spark, batch_files, ledger, out_dir, run_id)
        run_crawl(spark, block, files, rows, transport, out_dir, run_id, url_template, concurrency,
                  side=side, wait_scale=wait_scale, keep_stats=True)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
