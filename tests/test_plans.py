"""Physical plans keep the work in the JVM, prune columns and avoid single-task steps."""

from __future__ import annotations

import os

import pytest

from reelhouse.operators import catalog as ops
from reelhouse.operators import outcomes as oops
from reelhouse.operators.ordering import in_ranges, with_sequence
from reelhouse.plans import catalog_jobs as cj
from reelhouse.plans import ingest_jobs as ij


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_settling_fetches_is_a_hash_aggregation(spark, data_dir):
    text = plan(oops.fetch_statuses(ij._attempts(spark, data_dir)))
    assert "HashAggregate" in text and "SortAggregate" not in text


@pytest.mark.parametrize("job", [cj.total_revenue, cj.genre_counts, cj.top_profit, cj.catalog_quality_report,
                                 ij.resolve_outcomes, ij.pending_ids, ij.assign_batches])
def test_no_python_evaluation(spark, data_dir, job):
    text = plan(job(spark, data_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(cj.total_revenue(spark, data_dir))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "revenue_adj" in schema and "overview" not in schema and "original_title" not in schema


def test_numbering_range_partitions_the_rows(spark, data_dir):
    films = cj.films(spark, data_dir)
    text = (plan(in_ranges(films, ["film_id"])) + plan(ops.sorted_by_release(films))).lower()
    # Rows are range-partitioned; the only window sees the per-partition counts.
    assert "rangepartitioning" in text
    assert "singlepartition" not in text.split("broadcastexchange")[0]


def test_sequence_runs_in_many_tasks(spark):
    df = spark.range(0, 10000).withColumnRenamed("id", "k")
    numbered = with_sequence(df, ["k"], "seq", partitions=8)
    assert numbered.rdd.getNumPartitions() >= 2
