"""Oracle SQL (DuckDB) for the ingestion jobs.

Views: ``product_id_lines``, ``fetch_attempts``, ``batch_files``,
``failure_ledger`` and ``crawl_runs``. Each constant states what one job
returns, written directly from the rules, and is used by the tests.
"""

from __future__ import annotations

from reelhouse.plans.sql_fragments import BATCH_VIEW, SETTLED, VALID_LINES, json_int, product_fields

_ITEM_FIELDS = (f"{json_int('e', '$.id')} AS id, "
                "CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name, "
                "CASE WHEN json_type(e, '$.url_key') = 'VARCHAR' THEN json_extract_string(e, '$.url_key') END AS url_key, "
                "CASE WHEN json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
                "THEN CAST(json_extract(e, '$.price') AS DOUBLE) END AS price, "
                "CASE WHEN json_type(e, '$.description') = 'VARCHAR' "
                "THEN json_extract_string(e, '$.description') END AS description, "
                "CASE WHEN json_type(e, '$.images_url') = 'ARRAY' THEN list_transform("
                "CAST(json_extract(e, '$.images_url') AS JSON[]), lambda u: CASE WHEN json_type(u) = 'VARCHAR' "
                "THEN json_extract_string(u, '$') END) ELSE []::VARCHAR[] END AS images_url")

VALID_PRODUCT_IDS = f"WITH {VALID_LINES} SELECT line_no, pid FROM valid_lines"

ID_BLOCK = f"""
WITH {VALID_LINES}
SELECT line_no, pid FROM valid_lines WHERE line_no >= 0
QUALIFY row_number() OVER (ORDER BY line_no) <= 200000
"""

COMPLETED_IDS = f"""
WITH {BATCH_VIEW}
SELECT pid, CASE WHEN s AND l THEN 'both' WHEN s THEN 'stored' ELSE 'ledger' END AS source
FROM (SELECT pid, bool_or(s) AS s, bool_or(l) AS l FROM (
        SELECT pid, true AS s, false AS l FROM stored UNION ALL SELECT pid, false, true FROM ledger_ok)
      GROUP BY pid)
"""

COMPLETED_COUNT = f"WITH {BATCH_VIEW} SELECT count(*) AS n FROM completed"

PENDING_IDS = f"""
WITH {BATCH_VIEW}, {VALID_LINES}
SELECT line_no, pid FROM valid_lines WHERE pid NOT IN (SELECT pid FROM completed)
"""

REQUEST_URLS = f"""
WITH {BATCH_VIEW}, {VALID_LINES}
SELECT line_no, pid, 'https://api.shop.example/product-detail/api/v1/products/' || CAST(pid AS VARCHAR) AS url
FROM valid_lines WHERE pid NOT IN (SELECT pid FROM completed)
"""

RESUME_POINT = f"WITH {BATCH_VIEW} SELECT next_batch, fill, unreadable FROM resume"

SEALED_IDS = f"""
WITH {BATCH_VIEW}
SELECT DISTINCT {json_int('e', '$.id')} AS pid FROM items
WHERE {json_int('e', '$.id')} IS NOT NULL
  AND file_name IS DISTINCT FROM (SELECT open_file FROM resume)
"""

STORED_PRODUCTS_SCAN = f"""
WITH {BATCH_VIEW}
SELECT file_name, batch, CAST(position AS INTEGER) AS position, {_ITEM_FIELDS} FROM items
"""

FAILURE_LEDGER_SCAN = f"WITH {BATCH_VIEW} SELECT row_no, pid, status FROM ledger_ok"

BATCH_FILE_INDEX = r"""
SELECT file_name, batch,
       CASE WHEN batch IS NOT NULL THEN 'products_' || lpad(CAST(batch AS VARCHAR), CAST(greatest(3, length(CAST(batch AS VARCHAR))) AS INTEGER), '0') || '.json' END AS canonical_name,
       (CASE WHEN batch IS NOT NULL THEN 'products_' || lpad(CAST(batch AS VARCHAR), CAST(greatest(3, length(CAST(batch AS VARCHAR))) AS INTEGER), '0') || '.json' END)
           IS DISTINCT FROM file_name AS renamed
FROM (SELECT file_name,
             CASE WHEN regexp_full_match(file_name, '.*_[^_]*\.json')
                       AND regexp_full_match(regexp_extract(file_name, '_([^_]*)\.json$', 1), '[0-9]+')
                  THEN TRY_CAST(regexp_extract(file_name, '_([^_]*)\.json$', 1) AS INTEGER) END AS batch
      FROM batch_files)
"""

DUPLICATE_STORED_PRODUCTS = f"""
WITH {BATCH_VIEW}
SELECT id AS pid, count(*) AS copies, list_sort(list_distinct(list(batch) FILTER (WHERE batch IS NOT NULL))) AS batches
FROM (SELECT {json_int('e', '$.id')} AS id, batch FROM items) WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""

STORED_LEDGER_CONFLICTS = f"""
WITH {BATCH_VIEW}
SELECT pid, list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses
FROM ledger_ok WHERE pid IN (SELECT pid FROM stored) GROUP BY pid
"""

COUNTED_BATCHES = """
counted AS (
    SELECT * FROM bview WHERE batch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch ORDER BY written_at DESC, file_name DESC) = 1
),
elapsed AS (
    SELECT batch, written_at,
           CAST(date_diff('microsecond', lag(written_at) OVER (ORDER BY batch), written_at) AS DOUBLE) / 1e6 AS seconds
    FROM counted
)"""

BATCH_ELAPSED = f"WITH {BATCH_VIEW}, {COUNTED_BATCHES} SELECT batch, written_at, seconds FROM elapsed"

RUN_REPORT_LINES = f"""
WITH {BATCH_VIEW}, {COUNTED_BATCHES}
SELECT c.batch, printf('| %-5s | %-10s | %-10s | %-10s |', CAST(c.batch AS VARCHAR), CAST(c.n_items AS VARCHAR),
       CAST(c.n_items AS VARCHAR), CASE WHEN e.seconds IS NULL THEN 'n/a' ELSE printf('%.2fs', e.seconds) END) AS line
FROM counted c JOIN elapsed e USING (batch) WHERE c.readable
"""

RESOLVE_OUTCOMES = f"WITH {SETTLED} SELECT fetch_id, run_id, pid, status FROM settled WHERE status IS NOT NULL"

STATUS_BREAKDOWN_PER_RUN = f"""
WITH {SETTLED}
SELECT run_id, coalesce(status, 'PENDING') AS status, count(*) AS n FROM settled GROUP BY ALL
"""

ROUTE_OUTCOMES = f"""
WITH {SETTLED}
SELECT fetch_id, pid, status, CASE WHEN status = 'OK' THEN 'products' ELSE 'ledger' END AS destination
FROM settled WHERE status IS NOT NULL
"""

APPEND_FAILURE_LEDGER = f"""
WITH {SETTLED}
SELECT fetch_id, pid, status FROM settled WHERE status = '404' OR status LIKE 'FAIL (%'
"""

EXTRACT_PRODUCTS = f"""
WITH {SETTLED}
SELECT fetch_id, pid, {product_fields('dec_body')} FROM settled WHERE status = 'OK'
"""

RETRY_SCHEDULE = f"""
WITH {SETTLED}
SELECT s.fetch_id, s.pid, CAST(s.last_attempt + 1 AS INTEGER) AS next_attempt,
       CASE WHEN k.http_status = 429 AND k.kind <> 3 AND regexp_full_match(trim(k.retry_after), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trunc(CAST(trim(k.retry_after) AS DOUBLE)) AS DOUBLE)
            ELSE pow(2.0, s.last_attempt) END AS wait_min,
       CASE WHEN k.http_status = 429 AND k.kind <> 3 AND regexp_full_match(trim(k.retry_after), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trunc(CAST(trim(k.retry_after) AS DOUBLE)) AS DOUBLE)
            WHEN k.kind = 3 OR (k.http_status = 429 AND k.retry_after IS NULL) THEN pow(2.0, s.last_attempt + 1)
            ELSE pow(2.0, s.last_attempt) END AS wait_max
FROM settled s JOIN kinds k ON k.fetch_id = s.fetch_id AND k.attempt = s.last_attempt
WHERE s.status IS NULL
"""

ATTEMPT_DEDUP = """
SELECT * FROM fetch_attempts QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY attempt_id) = 1
"""

ATTEMPTS_PER_PRODUCT = f"""
WITH {SETTLED},
pf AS (SELECT pid, count(*) AS fetches, count(*) FILTER (WHERE status = 'OK') AS ok,
              count(*) FILTER (WHERE status = '404') AS not_found,
              count(*) FILTER (WHERE status LIKE 'FAIL (%') AS failed, count(*) FILTER (WHERE status IS NULL) AS pending
       FROM settled GROUP BY pid),
pa AS (SELECT pid, count(DISTINCT attempt_id) AS attempts,
              count(DISTINCT attempt_id) FILTER (WHERE http_status = 429) AS throttled
       FROM fetch_attempts GROUP BY pid)
SELECT pid, fetches, attempts, ok, not_found, failed, pending, throttled FROM pf JOIN pa USING (pid)
"""

ASSIGN_BATCHES = f"""
WITH {SETTLED}
SELECT fetch_id, pid, CAST((seq - 1) // 1000 + 1 AS INTEGER) AS batch,
       CAST(seq - 1000 * ((seq - 1) // 1000) AS INTEGER) AS position
FROM (SELECT fetch_id, pid, row_number() OVER (ORDER BY pid, fetch_id) AS seq FROM settled WHERE status = 'OK')
"""

_TOP_UP = f"""
WITH {SETTLED}, {BATCH_VIEW},
fresh AS (
    SELECT pid, min(fetch_id) AS fetch_id FROM settled
    WHERE status = 'OK' AND pid NOT IN (SELECT pid FROM completed) GROUP BY pid
),
placed AS (
    SELECT fetch_id, pid,
           CAST((SELECT next_batch FROM resume) + (g - 1) // 1000 AS INTEGER) AS batch,
           CAST((g - 1) % 1000 + 1 AS INTEGER) AS position
    FROM (SELECT fetch_id, pid, (SELECT fill FROM resume) + row_number() OVER (ORDER BY pid) AS g FROM fresh)
)"""

TOP_UP_BATCHES = _TOP_UP + " SELECT fetch_id, pid, batch, position FROM placed"

BATCH_STATS = _TOP_UP + """
SELECT batch,
       CAST(count(*) + CASE WHEN batch = (SELECT next_batch FROM resume) THEN (SELECT fill FROM resume) ELSE 0 END
            AS BIGINT) AS ok_total,
       count(*) AS ok_new
FROM placed GROUP BY batch
"""

WRITE_PRODUCT_BATCHES = _TOP_UP + """
SELECT batch, 'products_' || lpad(CAST(batch AS VARCHAR), CAST(greatest(3, length(CAST(batch AS VARCHAR))) AS INTEGER), '0') || '.json'
       AS file_name,
       CAST(count(*) + CASE WHEN batch = (SELECT next_batch FROM resume) THEN (SELECT fill FROM resume) ELSE 0 END
            AS INTEGER) AS items,
       CAST(count(*) AS INTEGER) AS new_items
FROM placed GROUP BY batch
"""

_RUN_RANK = """
run_rank AS (SELECT run_id, started_at, finished_at, row_number() OVER (ORDER BY started_at, run_id) AS run_rank
             FROM crawl_runs)"""

REPLAY_RUNS_BATCHES = f"""
WITH {SETTLED}, {BATCH_VIEW}, {_RUN_RANK},
fin AS (
    SELECT s.pid, s.run_id, r.run_rank, s.fetch_id, CASE WHEN s.status = 'OK' THEN 0 ELSE 1 END AS not_ok
    FROM settled s JOIN run_rank r USING (run_id) WHERE s.status IS NOT NULL
),
firsts AS (
    SELECT * FROM fin QUALIFY row_number() OVER (PARTITION BY pid ORDER BY run_rank, not_ok, fetch_id) = 1
),
placed AS (
    SELECT fetch_id, run_id, pid,
           (SELECT fill FROM resume) + row_number() OVER (ORDER BY run_rank, pid) AS g
    FROM firsts WHERE not_ok = 0 AND pid NOT IN (SELECT pid FROM completed)
)
SELECT fetch_id, run_id, pid, CAST((SELECT next_batch FROM resume) + (g - 1) // 1000 AS INTEGER) AS batch,
       CAST((g - 1) % 1000 + 1 AS INTEGER) AS position
FROM placed
"""

RUN_SUMMARY = f"""
WITH {SETTLED}, {BATCH_VIEW}, {_RUN_RANK},
finished_ids AS (
    SELECT run_id, {json_int('dec_body', '$.id')} AS pid FROM settled WHERE status = 'OK'
    UNION ALL
    SELECT run_id, pid FROM settled WHERE status = '404' OR status LIKE 'FAIL (%'
),
first_rank AS (
    SELECT pid, min(rk) AS rk FROM (
        SELECT pid, 0 AS rk FROM completed
        UNION ALL
        SELECT f.pid, r.run_rank FROM finished_ids f JOIN run_rank r USING (run_id) WHERE f.pid IS NOT NULL)
    GROUP BY pid
),
per_run AS (
    SELECT run_id, count(*) AS to_process, count(*) FILTER (WHERE status = 'OK') AS ok,
           count(*) FILTER (WHERE status LIKE 'FAIL (%') AS fail,
           count(*) FILTER (WHERE status = '404') AS not_found, count(*) FILTER (WHERE status IS NULL) AS pending
    FROM settled GROUP BY run_id
)
SELECT r.run_id,
       (SELECT count(*) FROM first_rank f WHERE f.rk < r.run_rank) AS completed_on_start,
       coalesce(p.to_process, 0) AS to_process,
       CAST(date_diff('microsecond', r.started_at, r.finished_at) AS DOUBLE) / 1e6 AS seconds,
       coalesce(p.ok, 0) AS ok, coalesce(p.fail, 0) AS fail, coalesce(p.not_found, 0) AS not_found,
       coalesce(p.pending, 0) AS pending
FROM run_rank r LEFT JOIN per_run p USING (run_id)
"""

PENDING_AFTER_ALL_RUNS = f"""
WITH {SETTLED}, {BATCH_VIEW}, {VALID_LINES},
finished AS (SELECT pid FROM settled WHERE status IS NOT NULL UNION SELECT pid FROM completed)
SELECT line_no, pid, pid NOT IN (SELECT pid FROM fetch_attempts) AS never_fetched
FROM valid_lines WHERE pid NOT IN (SELECT pid FROM finished)
"""

PRODUCT_CATALOG_UPSERT = f"""
WITH {SETTLED}, {BATCH_VIEW},
cand AS (
    SELECT {_ITEM_FIELDS}, 'stored' AS source, 0 AS is_new, NULL::TIMESTAMP AS t, NULL::BIGINT AS f,
           coalesce(batch, -1) AS b, position AS p
    FROM items
    UNION ALL
    SELECT {product_fields('dec_body')}, 'new' AS source, 1, dec_requested_at, fetch_id, NULL, NULL
    FROM settled WHERE status = 'OK'
)
SELECT id, name, url_key, price, description, images_url, source FROM cand WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY is_new DESC, t DESC NULLS LAST, f DESC NULLS LAST,
                                                  b DESC NULLS LAST, p DESC NULLS LAST) = 1
"""

APPROX_DISTINCT_REQUESTED_IDS_EXACT = "SELECT count(DISTINCT pid) AS distinct_pids FROM fetch_attempts"

TRANSIENT_FAILURES_TO_RETRY = f"""
WITH {BATCH_VIEW}
SELECT pid, count(*) AS entries, list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses
FROM ledger_ok WHERE pid NOT IN (SELECT pid FROM stored)
GROUP BY pid
HAVING bool_and(coalesce(status IN ('FAIL (TimeoutError)', 'FAIL (ServerDisconnectedError)',
                                    'FAIL (ClientConnectorError)', 'FAIL (ClientPayloadError)',
                                    'FAIL (ClientOSError)'), false))
"""
