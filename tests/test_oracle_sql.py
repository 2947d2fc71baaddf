"""Every job against oracle SQL run by DuckDB over the same tables.

The oracle SQL is written independently from the rules each job follows;
both must produce the same multiset of rows on the regular tables and on the
odd copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from reelhouse.plans import catalog_jobs as cj
from reelhouse.plans import catalog_sql as cs
from reelhouse.plans import ingest_jobs as ij
from reelhouse.plans import ingest_sql as isql
from reelhouse.plans import stream_jobs as sj
from reelhouse.plans.sql_fragments import SETTLED

PAIRS = [
    (cj.catalog_load_typed, cs.CATALOG_LOAD_TYPED),
    (cj.movies_by_release_date, cs.SORTED_BY_RELEASE),
    (cj.movies_rated_above, cs.RATED_ABOVE),
    (cj.revenue_extremes, cs.REVENUE_EXTREMES),
    (cj.total_revenue, cs.TOTAL_REVENUE),
    (cj.top_profit, cs.TOP_PROFIT),
    (cj.top_director, cs.TOP_DIRECTOR),
    (cj.top_cast_member, cs.TOP_CAST_MEMBER),
    (cj.genre_counts, cs.GENRE_COUNTS),
    (cj.catalog_csv_to_tsv, cs.CATALOG_ROUND_TRIP),
    (cj.director_counts, cs.DIRECTOR_COUNTS),
    (cj.cast_member_counts, cs.CAST_MEMBER_COUNTS),
    (cj.movie_profit, cs.MOVIE_PROFIT),
    (cj.release_date_keys, cs.RELEASE_DATE_KEYS),
    (cj.genre_counts_by_decade, cs.GENRE_COUNTS_BY_DECADE),
    (cj.revenue_by_genre, cs.REVENUE_BY_GENRE),
    (cj.yearly_revenue_profit, cs.YEARLY_REVENUE_PROFIT),
    (cj.top_cast_per_genre, cs.TOP_CAST_PER_GENRE),
    (cj.director_profit_leaders, cs.DIRECTOR_PROFIT_LEADERS),
    (cj.catalog_quality_report, cs.CATALOG_QUALITY_REPORT),
    (cj.duplicate_film_ids, cs.DUPLICATE_FILM_IDS),
    (cj.heavy_hitter_cast_members, cs.HEAVY_HITTER_CAST_MEMBERS),
    (cj.hot_genre_share, cs.HOT_GENRE_SHARE),
    (ij.valid_product_ids, isql.VALID_PRODUCT_IDS),
    (ij.id_block, isql.ID_BLOCK),
    (ij.completed_ids, isql.COMPLETED_IDS),
    (ij.completed_count, isql.COMPLETED_COUNT),
    (ij.pending_ids, isql.PENDING_IDS),
    (ij.request_urls, isql.REQUEST_URLS),
    (ij.sealed_ids, isql.SEALED_IDS),
    (ij.resume_point, isql.RESUME_POINT),
    (ij.stored_products_scan, isql.STORED_PRODUCTS_SCAN),
    (ij.failure_ledger_scan, isql.FAILURE_LEDGER_SCAN),
    (ij.batch_file_index, isql.BATCH_FILE_INDEX),
    (ij.duplicate_stored_products, isql.DUPLICATE_STORED_PRODUCTS),
    (ij.stored_ledger_conflicts, isql.STORED_LEDGER_CONFLICTS),
    (ij.batch_elapsed, isql.BATCH_ELAPSED),
    (ij.run_report_lines, isql.RUN_REPORT_LINES),
    (ij.resolve_outcomes, isql.RESOLVE_OUTCOMES),
    (ij.extract_products, isql.EXTRACT_PRODUCTS),
    (ij.route_outcomes, isql.ROUTE_OUTCOMES),
    (ij.retry_schedule, isql.RETRY_SCHEDULE),
    (ij.attempt_dedup, isql.ATTEMPT_DEDUP),
    (ij.status_breakdown_per_run, isql.STATUS_BREAKDOWN_PER_RUN),
    (ij.attempts_per_product, isql.ATTEMPTS_PER_PRODUCT),
    (ij.append_failure_ledger, isql.APPEND_FAILURE_LEDGER),
    (ij.assign_batches, isql.ASSIGN_BATCHES),
    (ij.top_up_batches, isql.TOP_UP_BATCHES),
    (ij.batch_stats, isql.BATCH_STATS),
    (ij.write_product_batches, isql.WRITE_PRODUCT_BATCHES),
    (ij.replay_runs_batches, isql.REPLAY_RUNS_BATCHES),
    (ij.product_catalog_upsert, isql.PRODUCT_CATALOG_UPSERT),
    (ij.run_summary, isql.RUN_SUMMARY),
    (ij.pending_after_all_runs, isql.PENDING_AFTER_ALL_RUNS),
    (cj.release_year_mismatch, cs.RELEASE_YEAR_MISMATCH),
    (ij.transient_failures_to_retry, isql.TRANSIENT_FAILURES_TO_RETRY),
    (sj.streaming_attempt_ingest, isql.ATTEMPT_DEDUP),
    (sj.streaming_outcome_counts, isql.STATUS_BREAKDOWN_PER_RUN),
    (sj.streaming_genre_counts, cs.GENRE_TOTALS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_oracle_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    problem = diff(job(spark, data_dir), duck(data_dir), sql)
    assert problem is None, problem


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_percentiles_are_within_rank_error(spark, data_root, folder):
    """Approximate percentiles checked against an exact brute-force ranking."""
    import math

    data_dir = os.path.join(data_root, folder)
    got = {(r.run_id, r.status): r for r in ij.fetch_latency_by_status(spark, data_dir).collect()}
    con = duck(data_dir)
    exact = con.sql(f"""
        WITH {SETTLED},
        att AS (SELECT attempt_id, min(fetch_id) AS fetch_id, min(run_id) AS run_id,
                       min(date_diff('microsecond', requested_at, recorded_at)) / 1e6 AS latency
                FROM fetch_attempts GROUP BY attempt_id)
        SELECT a.run_id, coalesce(s.status, 'PENDING') AS status, list(a.latency ORDER BY a.latency) AS lat
        FROM att a JOIN settled s USING (fetch_id) GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for run_id, status, lat in exact:
        row = got[(run_id, status)]
        assert row.attempts == len(lat)
        for q, value in [(0.5, row.p50_seconds), (0.9, row.p90_seconds), (0.99, row.p99_seconds)]:
            n = len(lat)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lat) if abs(v - value) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def _rank_ok(sorted_values, q, value):
    import math

    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if abs(v - value) <= 1e-9 * max(1.0, abs(v))]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_counts_within_five_percent(spark, data_root, folder):
    from reelhouse.plans.sql_fragments import tokens

    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    exact_cast = con.sql(f"SELECT count(DISTINCT t) FROM (SELECT unnest({tokens('cast_names')}) AS t FROM film_rows)"
                         ).fetchall()[0][0]
    exact_pids = con.sql("SELECT count(DISTINCT pid) FROM fetch_attempts").fetchall()[0][0]
    got_cast = cj.approx_distinct_cast_members(spark, data_dir).collect()[0].distinct_cast
    got_pids = ij.approx_distinct_requested_ids(spark, data_dir).collect()[0].distinct_pids
    assert abs(got_cast - exact_cast) <= 0.05 * exact_cast
    assert abs(got_pids - exact_pids) <= 0.05 * exact_pids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quantiles_within_rank_error(spark, data_root, folder):
    from reelhouse.plans.sql_fragments import REVENUE, product_fields

    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    revenues = [r[0] for r in con.sql(f"SELECT {REVENUE} AS r FROM film_rows WHERE {REVENUE} > 0 ORDER BY r").fetchall()]
    prices = [r[0] for r in con.sql(
        f"WITH {SETTLED} SELECT price FROM (SELECT {product_fields('dec_body')} FROM settled WHERE status = 'OK') "
        "WHERE price IS NOT NULL ORDER BY price").fetchall()]
    for row in cj.approx_revenue_quantiles(spark, data_dir).collect():
        assert _rank_ok(revenues, row.q, row.value)
    for row in ij.approx_price_quantiles(spark, data_dir).collect():
        assert _rank_ok(prices, row.q, row.value)
