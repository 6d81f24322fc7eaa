"""Reference SQL for the download and response jobs, written for DuckDB over
the tables registered as views under their own names. Each constant states
what one job returns, so it can be compared with the Spark job row for row."""

from __future__ import annotations

# Status of one attempt, testing the error first.
_ATTEMPT_STATUS = """CASE WHEN error = 'timeout' THEN 'FAILED_TIMEOUT'
     WHEN error IS NOT NULL THEN 'FAILED_HTTP_ERROR'
     WHEN http_status = 200 THEN 'SUCCEEDED'
     WHEN http_status IN (401, 403) THEN 'FAILED_LOGIN_REQUIRED'
     WHEN http_status IS NOT NULL THEN 'FAILED_HTTP_' || CAST(http_status AS VARCHAR)
     ELSE 'FAILED_HTTP_ERROR' END"""

# The deciding attempt per (file_url, dest_path).
_LATEST = f"""latest AS (
  SELECT file_url, dest_path, {_ATTEMPT_STATUS} AS status FROM attempts
  QUALIFY row_number() OVER (PARTITION BY file_url, dest_path
                             ORDER BY attempt_no DESC, attempted_at DESC,
                                      http_status DESC NULLS LAST, error DESC NULLS LAST) = 1
)"""

DOWNLOAD_STATUS_SQL = f"""
SELECT file_url, dest_path, attempt_no, attempted_at, {_ATTEMPT_STATUS} AS status FROM attempts
"""

SKIP_STORED_SQL = """
SELECT m.file_id, m.dest_path,
       coalesce(m.status, CASE WHEN s.dest_path IS NOT NULL THEN 'SUCCEEDED' END) AS status,
       (m.status IS NULL AND s.dest_path IS NOT NULL) AS skipped
FROM manifest m LEFT JOIN (SELECT DISTINCT dest_path FROM stored_paths) s
  ON m.dest_path = s.dest_path
"""

DOWNLOAD_SETTLEMENT_SQL = f"""
WITH {_LATEST}
SELECT m.file_id, m.project_id, m.file_name, m.file_type, m.dest_path,
       CASE WHEN m.dest_path IN (SELECT dest_path FROM stored_paths) THEN 'SUCCEEDED'
            ELSE l.status END AS status
FROM manifest m LEFT JOIN latest l ON m.file_url = l.file_url AND m.dest_path = l.dest_path
WHERE m.status IS NULL
"""

FETCH_QUEUE_SQL = """
SELECT m.file_id, m.project_id, m.pos, m.file_url, m.dest_path FROM manifest m
WHERE m.status IS NULL
  AND m.dest_path NOT IN (SELECT dest_path FROM stored_paths)
  AND NOT EXISTS (SELECT 1 FROM attempts a
                  WHERE a.file_url = m.file_url AND a.dest_path = m.dest_path)
"""

_QUEUE = """queue AS (
  SELECT f.id, f.project_id, f.file_name,
         coalesce(m.file_url, p.project_url || '/' || f.file_name) AS file_url,
         coalesce(m.dest_path, 'data/' || p.download_repository_folder || '/'
                  || p.download_project_folder || '/' || f.file_name) AS dest_path
  FROM files f JOIN projects p ON f.project_id = p.id
  LEFT JOIN manifest m ON m.file_id = f.id
  WHERE f.status = 'FAILED_HTTP_429'
)"""

RETRY_QUEUE_SQL = f"WITH {_QUEUE} SELECT id, project_id, file_name, file_url, dest_path FROM queue"

APPLY_RETRIES_SQL = f"""
WITH {_QUEUE}, {_LATEST}, outcome AS (
  SELECT q.id, l.status FROM queue q
  JOIN latest l ON q.file_url = l.file_url AND q.dest_path = l.dest_path
)
SELECT f.id, f.project_id, f.file_name, f.file_type, coalesce(o.status, f.status) AS status
FROM files f LEFT JOIN outcome o ON f.id = o.id
"""

RETRY_FAILED_FILES_SQL = f"""
WITH {_LATEST}, outcome AS (
  SELECT f.id, l.status FROM files f
  JOIN manifest m ON m.file_id = f.id
  JOIN latest l ON m.file_url = l.file_url AND m.dest_path = l.dest_path
  WHERE f.status = 'FAILED_HTTP_429'
)
SELECT f.id, f.project_id, f.file_name, f.file_type, coalesce(o.status, f.status) AS status
FROM files f LEFT JOIN outcome o ON f.id = o.id
"""

NO_FILE_PLACEHOLDERS_SQL = """
SELECT id AS project_id, 'no_files' AS file_name, '' AS file_type,
       CASE WHEN download_method = 'SCRAPING' OR repository_id = 2
            THEN 'FAILED_NO_DOWNLOAD_LINK' ELSE 'FAILED_LOGIN_REQUIRED' END AS status
FROM projects WHERE id NOT IN (SELECT project_id FROM files)
"""

SETTLED_FILES_SQL = f"""
WITH {_LATEST}, outcomes AS (
  SELECT m.file_id AS id, m.project_id, m.file_name, m.file_type,
         coalesce(m.status, CASE WHEN EXISTS (SELECT 1 FROM stored_paths s WHERE s.dest_path = m.dest_path)
                                 THEN 'SUCCEEDED' ELSE l.status END) AS status
  FROM manifest m LEFT JOIN latest l ON m.file_url = l.file_url AND m.dest_path = l.dest_path
  WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.id = m.file_id)
), settled AS (
  SELECT id, project_id, file_name, file_type, status FROM files
  UNION ALL SELECT * FROM outcomes WHERE status IS NOT NULL
), held AS (
  SELECT project_id, bool_and(coalesce(regexp_full_match(file_name, 'documentation_[0-9]+\\.pdf')
                                       AND status NOT IN ('SUCCEEDED', 'SUCCESS'), false)) AS failed
  FROM settled GROUP BY project_id
), bare AS (
  SELECT p.id AS project_id, CASE WHEN download_method = 'SCRAPING' OR repository_id = 2
         THEN 'FAILED_NO_DOWNLOAD_LINK' ELSE 'FAILED_LOGIN_REQUIRED' END AS status
  FROM projects p LEFT JOIN held h ON h.project_id = p.id
  WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.project_id = p.id AND o.status IS NULL)
    AND (h.failed IS NULL OR (h.failed AND p.query_string = 'interview,qualitative,qdpx'))
)
SELECT * FROM settled
UNION ALL
SELECT (SELECT max(id) FROM (SELECT id FROM files UNION ALL SELECT file_id FROM manifest))
       + row_number() OVER (ORDER BY project_id, status), project_id, 'no_files', '', status
FROM bare
"""

USABLE_RESPONSES_SQL = """
SELECT * FROM responses
WHERE CASE
  WHEN kind IN ('listing', 'detail', 'file_list') THEN
    error IS NULL AND coalesce(http_status < 400, true) AND coalesce(json_valid(body), false)
    AND (NOT (source = 'dataverse' AND kind IN ('detail', 'file_list'))
         OR coalesce(try(json_extract_string(body, '$.status')) = 'OK', false))
  WHEN kind IN ('materials', 'seed', 'page') THEN coalesce(http_status = 200, false) AND error IS NULL
  ELSE false END
"""

RETRY_OUTCOME_SUMMARY_SQL = f"""
WITH {_LATEST}, retried AS (
  SELECT f.id, f.status AS status_before, l.status AS attempt_status FROM files f
  JOIN (SELECT DISTINCT file_id FROM manifest) k ON k.file_id = f.id
  LEFT JOIN manifest m ON m.file_id = f.id
  LEFT JOIN latest l ON m.file_url = l.file_url AND m.dest_path = l.dest_path
  WHERE f.status = 'FAILED_HTTP_429'
)
SELECT status_before, coalesce(attempt_status, status_before) AS status_after,
       CAST(count(*) AS BIGINT) AS n_files
FROM retried GROUP BY 1, 2
"""
