"""Reference SQL (DuckDB dialect) for the catalog jobs, over views named after the tables.

Each constant states what its job returns; the test suite runs both and
compares them.
"""

OWNER_ACTIVITY_SQL = """
SELECT a.id AS user_id,
       CAST(coalesce(d.total, 0) AS BIGINT) AS total_datasets,
       CAST(coalesce(d.processed, 0) AS BIGINT) AS processed_datasets,
       CAST(coalesce(d.total, 0) - coalesce(d.processed, 0) AS BIGINT) AS pending_datasets,
       CAST(coalesce(r.total, 0) AS BIGINT) AS total_reports
FROM accounts a
LEFT JOIN (SELECT user_id, count(*) AS total, count_if(is_processed) AS processed
           FROM datasets GROUP BY user_id) d ON d.user_id = a.id
LEFT JOIN (SELECT user_id, count(*) AS total FROM reports GROUP BY user_id) r ON r.user_id = a.id
"""

LIST_OWNER_DATASETS_SQL = """
SELECT id, user_id, file_name, uploaded_at,
       CASE WHEN is_processed THEN 'Processed' ELSE 'Pending' END AS state,
       row_number() OVER (PARTITION BY user_id ORDER BY id DESC) AS position
FROM datasets
"""

LOOKUP_REQUESTED_DATASETS_SQL = """
SELECT * FROM datasets d
WHERE EXISTS (SELECT 1 FROM dataset_requests r WHERE r.dataset_id = d.id AND r.user_id = d.user_id)
"""

SEARCH_DATASETS_CATALOG_SQL = """
SELECT d.id, d.file_name, a.email, d.uploaded_at, d.is_processed,
       row_number() OVER (ORDER BY d.uploaded_at DESC, d.id DESC) AS position
FROM datasets d LEFT JOIN accounts a ON a.id = d.user_id
WHERE d.is_processed
  AND d.uploaded_at >= TIMESTAMP '2025-01-01 00:00:00' AND d.uploaded_at < TIMESTAMP '2026-01-01 00:00:00'
  AND (contains(lower(d.file_name), 'court') OR coalesce(contains(lower(a.email), 'court'), false))
  AND (contains(lower(d.file_name), 'cases') OR coalesce(contains(lower(a.email), 'cases'), false))
"""

SEARCH_REPORTS_CATALOG_SQL = """
SELECT r.id, r.user_id, a.email, r.created_at,
       row_number() OVER (ORDER BY r.created_at DESC, r.id DESC) AS position
FROM reports r JOIN accounts a ON a.id = r.user_id
WHERE r.created_at >= TIMESTAMP '2025-06-01 00:00:00' AND r.created_at < TIMESTAMP '2025-07-01 00:00:00'
  AND contains(lower(a.email), 'example.net')
"""

SEARCH_USERS_CATALOG_SQL = """
SELECT id, name, email, row_number() OVER (ORDER BY id) AS position
FROM accounts
WHERE (contains(lower(name), 'ka') OR contains(lower(email), 'ka'))
  AND (contains(lower(name), 'example.org') OR contains(lower(email), 'example.org'))
"""

SEARCH_ALL_CATALOGS_SQL = """
WITH searches AS (SELECT unnest(['EXAMPLE ka', 'court csv example.org', 'résumé', 'campus.test 1']) AS search),
records AS (
  SELECT 'account' AS record, id, NULL AS stamp, -id AS place, [name, email] AS fields FROM accounts
  UNION ALL SELECT 'dataset', d.id, d.uploaded_at, d.id, [d.file_name, a.email]
  FROM datasets d LEFT JOIN accounts a ON a.id = d.user_id
  UNION ALL SELECT 'report', r.id, r.created_at, r.id, [a.email] FROM reports r JOIN accounts a ON a.id = r.user_id)
SELECT search, record, id,
       row_number() OVER (PARTITION BY search, record ORDER BY stamp DESC, place DESC) AS position
FROM searches, records
WHERE len(list_filter(string_split(lower(search), ' '),
                      lambda w: len(list_filter(fields, lambda f: contains(lower(f), w))) = 0)) = 0
"""

CLOSE_ACCOUNTS_CASCADE_SQL = """
WITH closed AS (SELECT id FROM accounts WHERE lower(email) LIKE '%@campus.test'),
gone AS (SELECT id FROM datasets WHERE user_id IN (SELECT id FROM closed))
SELECT 'account' AS record, id, 'deleted' AS effect FROM closed
UNION ALL SELECT 'dataset', id, 'deleted' FROM gone
UNION ALL SELECT 'dataset', id, 'unlinked' FROM datasets
  WHERE id NOT IN (SELECT id FROM gone) AND parent_dataset_id IN (SELECT id FROM gone)
UNION ALL SELECT 'report', id, 'deleted' FROM reports WHERE user_id IN (SELECT id FROM closed)
UNION ALL SELECT 'cleaned_dataset', id, 'deleted' FROM cleaned_datasets WHERE original_dataset_id IN (SELECT id FROM gone)
UNION ALL SELECT 'cleaned_dataset', id, 'unlinked' FROM cleaned_datasets
  WHERE original_dataset_id NOT IN (SELECT id FROM gone) AND cleaned_by_id IN (SELECT id FROM closed)
"""

REQUEST_LATENCY_BY_ACTION_SQL = """
WITH first_requests AS (
  SELECT r.action, d.id, (epoch_us(min(r.requested_at)) - epoch_us(any_value(d.uploaded_at))) / 1e6 AS delay
  FROM dataset_requests r JOIN datasets d ON d.id = r.dataset_id AND d.user_id = r.user_id
  WHERE r.requested_at >= d.uploaded_at GROUP BY r.action, d.id)
SELECT action, count(*) AS datasets, avg(delay) AS mean_delay_seconds, median(delay) AS median_delay_seconds,
       max(delay) AS max_delay_seconds
FROM first_requests GROUP BY action
"""

DELETE_DATASETS_CASCADE_SQL = """
WITH gone AS (
  SELECT d.id FROM datasets d
  WHERE EXISTS (SELECT 1 FROM dataset_requests r
                WHERE r.action = 'delete' AND r.dataset_id = d.id AND r.user_id = d.user_id))
SELECT d.id, d.user_id, d.file, d.file_name, d.uploaded_at, d.is_processed,
       CASE WHEN d.parent_dataset_id IN (SELECT id FROM gone) THEN NULL ELSE d.parent_dataset_id END
         AS parent_dataset_id,
       d.status
FROM datasets d WHERE d.id NOT IN (SELECT id FROM gone)
"""

SERVE_DOWNLOAD_REQUESTS_SQL = """
WITH req AS (SELECT DISTINCT request_id, dataset_id, user_id FROM dataset_requests WHERE action = 'download'),
latest AS (SELECT original_dataset_id, arg_max(id, (cleaned_at, id)) AS cid,
                  arg_max(file, (cleaned_at, id)) AS file
           FROM cleaned_datasets GROUP BY original_dataset_id)
SELECT q.request_id, q.dataset_id,
       CASE WHEN d.id IS NULL OR d.user_id <> q.user_id THEN 'not_found'
            WHEN l.cid IS NULL THEN 'not_cleaned' ELSE 'served' END AS outcome,
       CASE WHEN d.user_id = q.user_id THEN l.cid END AS cleaned_dataset_id,
       CASE WHEN d.user_id = q.user_id THEN l.file END AS file
FROM req q LEFT JOIN datasets d ON d.id = q.dataset_id
LEFT JOIN latest l ON l.original_dataset_id = q.dataset_id
"""

SYNC_PROCESSED_FLAGS_SQL = """
SELECT id, user_id, file, file_name, uploaded_at,
       is_processed OR id IN (SELECT original_dataset_id FROM cleaned_datasets) AS is_processed,
       parent_dataset_id, status
FROM datasets
"""

CLEANING_HISTORY_BY_OWNER_SQL = """
WITH v AS (
  SELECT d.user_id, c.original_dataset_id,
         coalesce(starts_with(trim(json_extract(c.cleaning_report, '$.summary')::VARCHAR), '{'), false) AS has_summary,
         TRY_CAST(json_extract(c.cleaning_report, '$.summary.rows_removed') AS BIGINT) AS removed
  FROM cleaned_datasets c JOIN datasets d ON d.id = c.original_dataset_id)
SELECT user_id, count(*) AS cleaned_versions, count(DISTINCT original_dataset_id) AS datasets_cleaned,
       CAST(coalesce(sum(CASE WHEN has_summary THEN coalesce(removed, 0) END), 0) AS BIGINT) AS rows_removed,
       count_if(NOT has_summary) AS reports_without_summary
FROM v GROUP BY user_id
"""

MONTHLY_UPLOAD_TREND_SQL = """
WITH d AS (SELECT strftime(uploaded_at, '%Y-%m') AS month, count(*) AS uploads,
                  count_if(is_processed) AS processed, count_if(status = 'prepared') AS prepared,
                  count(DISTINCT user_id) AS active_owners
           FROM datasets GROUP BY 1),
r AS (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS reports FROM reports GROUP BY 1)
SELECT coalesce(d.month, r.month) AS month,
       CAST(coalesce(uploads, 0) AS BIGINT) AS uploads, CAST(coalesce(processed, 0) AS BIGINT) AS processed,
       CAST(coalesce(prepared, 0) AS BIGINT) AS prepared, CAST(coalesce(active_owners, 0) AS BIGINT) AS active_owners,
       CAST(coalesce(reports, 0) AS BIGINT) AS reports
FROM d FULL JOIN r ON d.month = r.month
"""

DATASET_REQUEST_COUNTS_SQL = """
WITH q AS (SELECT DISTINCT r.request_id, r.dataset_id, r.action, r.requested_at
           FROM dataset_requests r JOIN datasets d ON d.id = r.dataset_id AND d.user_id = r.user_id)
SELECT dataset_id,
       count(DISTINCT request_id) FILTER (WHERE action = 'view') AS views,
       count(DISTINCT request_id) FILTER (WHERE action = 'clean') AS cleans,
       count(DISTINCT request_id) FILTER (WHERE action = 'result') AS results,
       count(DISTINCT request_id) FILTER (WHERE action = 'download') AS downloads,
       count(DISTINCT request_id) FILTER (WHERE action = 'delete') AS deletes,
       max(requested_at) AS last_requested_at
FROM q GROUP BY dataset_id
"""

DATASET_LINEAGE_ROOTS_SQL = """
WITH RECURSIVE links AS (
  SELECT d.id, p.id AS parent FROM datasets d LEFT JOIN datasets p ON p.id = d.parent_dataset_id),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM links
  UNION ALL
  SELECT w.id, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.id = w.cur WHERE l.parent IS NOT NULL)
SELECT w.id, w.cur AS root_id, CAST(w.depth AS INTEGER) AS depth
FROM walk w JOIN links l ON l.id = w.cur WHERE l.parent IS NULL
"""

VERSION_FAMILY_SIZES_SQL = f"""
WITH roots AS ({DATASET_LINEAGE_ROOTS_SQL})
SELECT r.root_id, count(*) AS family_size, max(r.depth) AS max_depth,
       count_if(d.is_processed) AS processed, count(DISTINCT d.user_id) AS owners
FROM roots r JOIN datasets d ON d.id = r.id
GROUP BY r.root_id HAVING count(*) >= 2
"""

CATALOG_INTEGRITY_AUDIT_SQL = """
SELECT 'dataset_without_owner' AS "check",
       (SELECT count(*) FROM datasets WHERE user_id NOT IN (SELECT id FROM accounts)) AS violations
UNION ALL SELECT 'dangling_parent', (SELECT count(*) FROM datasets
  WHERE parent_dataset_id IS NOT NULL AND parent_dataset_id NOT IN (SELECT id FROM datasets))
UNION ALL SELECT 'prepared_without_parent', (SELECT count(*) FROM datasets
  WHERE status = 'prepared' AND parent_dataset_id IS NULL)
UNION ALL SELECT 'original_with_parent', (SELECT count(*) FROM datasets
  WHERE status = 'original' AND parent_dataset_id IS NOT NULL)
UNION ALL SELECT 'cleaned_not_marked_processed', (SELECT count(*) FROM datasets
  WHERE NOT is_processed AND id IN (SELECT original_dataset_id FROM cleaned_datasets))
UNION ALL SELECT 'processed_without_version', (SELECT count(*) FROM datasets
  WHERE is_processed AND id NOT IN (SELECT original_dataset_id FROM cleaned_datasets))
UNION ALL SELECT 'version_without_dataset', (SELECT count(*) FROM cleaned_datasets
  WHERE original_dataset_id NOT IN (SELECT id FROM datasets))
UNION ALL SELECT 'report_shape_mismatch', (SELECT count(*) FROM cleaned_datasets
  WHERE json_extract(cleaning_report, '$.summary') IS NOT NULL
    AND (TRY_CAST(json_extract(cleaning_report, '$.summary.cleaned_rows') AS BIGINT) <> rows
         OR TRY_CAST(json_extract(cleaning_report, '$.summary.cleaned_columns') AS BIGINT) <> columns))
UNION ALL SELECT 'email_case_collision', (SELECT count(*) FROM accounts
  WHERE lower(email) IN (SELECT lower(email) FROM accounts GROUP BY 1 HAVING count(*) > 1))
"""

STREAM_REQUEST_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT request_id, dataset_id, user_id, action FROM dataset_requests)
SELECT r.action, CASE WHEN d.user_id = r.user_id THEN 'ok' ELSE 'rejected' END AS outcome,
       count(*) AS requests
FROM r LEFT JOIN datasets d ON d.id = r.dataset_id
GROUP BY 1, 2
"""

CATALOG_SQL = {
    "owner_activity": OWNER_ACTIVITY_SQL,
    "list_owner_datasets": LIST_OWNER_DATASETS_SQL,
    "lookup_requested_datasets": LOOKUP_REQUESTED_DATASETS_SQL,
    "search_datasets_catalog": SEARCH_DATASETS_CATALOG_SQL,
    "search_reports_catalog": SEARCH_REPORTS_CATALOG_SQL,
    "search_users_catalog": SEARCH_USERS_CATALOG_SQL,
    "search_all_catalogs": SEARCH_ALL_CATALOGS_SQL,
    "close_accounts_cascade": CLOSE_ACCOUNTS_CASCADE_SQL,
    "request_latency_by_action": REQUEST_LATENCY_BY_ACTION_SQL,
    "delete_datasets_cascade": DELETE_DATASETS_CASCADE_SQL,
    "serve_download_requests": SERVE_DOWNLOAD_REQUESTS_SQL,
    "sync_processed_flags": SYNC_PROCESSED_FLAGS_SQL,
    "cleaning_history_by_owner": CLEANING_HISTORY_BY_OWNER_SQL,
    "monthly_upload_trend": MONTHLY_UPLOAD_TREND_SQL,
    "dataset_request_counts": DATASET_REQUEST_COUNTS_SQL,
    "dataset_lineage_roots": DATASET_LINEAGE_ROOTS_SQL,
    "version_family_sizes": VERSION_FAMILY_SIZES_SQL,
    "catalog_integrity_audit": CATALOG_INTEGRITY_AUDIT_SQL,
    "stream_owner_activity": OWNER_ACTIVITY_SQL,
    "stream_request_outcomes": STREAM_REQUEST_OUTCOMES_SQL,
}
