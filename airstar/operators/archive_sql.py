"""Reference SQL (DuckDB dialect) for the archive crawl operators.

Plain-SQL restatements of what the DataFrame operators in ``archive`` and
``landing`` compute over listing pages, the folder ledger, run requests, the
fetch log and raw downloads.  Tests run them in DuckDB and compare.
"""

from __future__ import annotations

_ROOT = "https://archive.example.net/"
_ROOT_RE = _ROOT.replace(".", "\\.")
_HREF = "'<[aA]\\s[^>]*?href=\"([^\"]*)\"'"
_DAY = "'^([0-9]{4}-[0-9]{2}-[0-9]{2})/'"
_STRICT = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

LISTING_LINKS_SQL = f"""
WITH links AS (
  SELECT page_url, unnest(list_distinct(regexp_extract_all(html, {_HREF}, 1))) AS href
  FROM listing_pages WHERE http_status = 200 AND html IS NOT NULL
)
SELECT page_url, href,
       CASE WHEN regexp_matches(href, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/') THEN 'folder'
            WHEN regexp_matches(href, '^[0-9]{{4}}/$') THEN 'year'
            WHEN contains(href, '.csv') THEN 'file' ELSE 'other' END AS kind,
       count(*) AS n_copies
FROM links GROUP BY page_url, href"""

_DISCOVERED = f"""
discovered AS (
  SELECT DISTINCT prefix || regexp_extract(href, {_DAY}, 1) || '/' AS folder,
         try_strptime(regexp_extract(href, {_DAY}, 1), '%Y-%m-%d')::DATE AS folder_date
  FROM (
    SELECT CASE WHEN page_url = '{_ROOT}' THEN '' ELSE substr(page_url, {len(_ROOT) + 1}, 5)
           END AS prefix,
           unnest(regexp_extract_all(html, {_HREF}, 1)) AS href
    FROM listing_pages
    WHERE http_status = 200 AND html IS NOT NULL
      AND (page_url = '{_ROOT}' OR regexp_matches(page_url, '^{_ROOT_RE}[0-9]{{4}}/$')))
  WHERE regexp_matches(href, {_DAY})
)"""

DISCOVER_FOLDERS_SQL = f"WITH {_DISCOVERED}\nSELECT folder, folder_date FROM discovered"

_CHECKED = f"""
checked AS (
  SELECT request_id, s AS start, e AS "end", s IS NOT NULL AND e IS NOT NULL AS valid,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN greatest(e - s + 1, 0) END::INTEGER
           AS n_days
  FROM (SELECT request_id,
               CASE WHEN regexp_full_match(start_date, {_STRICT})
                    THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
               CASE WHEN regexp_full_match(end_date, {_STRICT})
                    THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS e
        FROM run_requests)
)"""

VALIDATE_RUN_REQUESTS_SQL = f"WITH {_CHECKED}\nSELECT * FROM checked"

FOLDERS_IN_RANGE_SQL = f"""WITH {_DISCOVERED}, {_CHECKED}
SELECT c.request_id, d.folder, d.folder_date FROM checked c JOIN discovered d
  ON d.folder_date BETWEEN c.start AND c."end" WHERE c.valid"""

def _registered(start: str, end: str) -> str:
    return f"""{_DISCOVERED},
registered AS (
  SELECT folder, processed FROM folder_ledger
  UNION ALL
  SELECT folder, false FROM discovered
  WHERE folder_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND folder NOT IN (SELECT folder FROM folder_ledger)
)"""


_REGISTERED = _registered("2023-12-20", "2024-03-05")

REGISTER_NEW_FOLDERS_SQL = f"WITH {_REGISTERED}\nSELECT * FROM registered"

PENDING_FOLDERS_SQL = f"WITH {_REGISTERED}\nSELECT folder FROM registered WHERE NOT processed"

BUILD_DOWNLOAD_MANIFEST_SQL = f"""WITH {_REGISTERED},
links AS (
  SELECT page_url, unnest(regexp_extract_all(html, {_HREF}, 1)) AS href
  FROM listing_pages WHERE http_status = 200 AND html IS NOT NULL
)
SELECT DISTINCT r.folder, l.page_url || l.href AS url, l.href AS file_name,
       ends_with(l.href, '.gz') AS gz
FROM registered r JOIN links l ON l.page_url = '{_ROOT}' || r.folder
WHERE NOT r.processed AND contains(l.href, '.csv')"""

_ATTEMPTS = "attempts AS (SELECT DISTINCT ON (url, run_id, attempt) * FROM fetch_log)"

DOWNLOAD_OUTCOMES_SQL = f"""WITH {_ATTEMPTS}
SELECT url, run_id, min(folder) AS folder, count(DISTINCT attempt)::INTEGER AS attempts,
       arg_max_null(http_status, attempt) AS final_status,
       coalesce(bool_or(http_status = 200), false) AS succeeded,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM attempts GROUP BY url, run_id"""

_COMPLETION = """
per_url AS (
  SELECT folder, url, coalesce(bool_or(http_status IN (200, 404)), false) AS settled,
         max(run_id) AS last_run
  FROM fetch_log GROUP BY folder, url
),
completion AS (
  SELECT folder, count(*) AS n_urls, count(*) FILTER (WHERE settled) AS n_settled,
         count(*) - count(*) FILTER (WHERE settled) AS n_failed,
         count(*) = count(*) FILTER (WHERE settled) AS complete, max(last_run) AS last_run
  FROM per_url GROUP BY folder
)"""

FOLDER_COMPLETION_SQL = f"WITH {_COMPLETION}\nSELECT * FROM completion"

MARK_PROCESSED_FOLDERS_SQL = f"""WITH {_REGISTERED}, {_COMPLETION}
SELECT r.folder, r.processed OR coalesce(c.complete, false) AS processed
FROM registered r LEFT JOIN completion c USING (folder)"""

RETRY_QUEUE_SQL = f"""WITH {_ATTEMPTS}
SELECT url, min(folder) AS folder, count(DISTINCT run_id) AS n_runs, count(*) AS n_attempts,
       max(run_id) AS last_run, arg_max_null(http_status, (run_id, attempt)) AS last_status,
       arg_max_null(error, (run_id, attempt)) AS last_error
FROM attempts GROUP BY url
HAVING NOT coalesce(bool_or(http_status IN (200, 404)), false)"""

RUN_FOR_DATE_RANGE_SQL = f"""WITH {_registered("2024-01-17", "2024-03-05")}, {_COMPLETION},
links AS (
  SELECT page_url, unnest(regexp_extract_all(html, {_HREF}, 1)) AS href
  FROM listing_pages WHERE http_status = 200 AND html IS NOT NULL
),
pending AS (SELECT folder FROM registered WHERE NOT processed),
manifest AS (
  SELECT DISTINCT p.folder, l.page_url || l.href AS url
  FROM pending p JOIN links l ON l.page_url = '{_ROOT}' || p.folder
  WHERE contains(l.href, '.csv')
),
downloads AS (SELECT r.*, m.folder FROM raw_files r JOIN manifest m USING (url)),
newest AS (
  SELECT file_name, content FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name
                                 ORDER BY run_id DESC, fetched_at DESC, file_id DESC) AS rn
    FROM downloads) WHERE rn = 1
),
validity AS (
  SELECT file_name, coalesce(list_has_all(string_split(
           list_filter(regexp_split_to_array(content, '\\r?\\n|\\r$'),
                       lambda x: x <> '')[1], ';'),
           ['sensor_id', 'sensor_type', 'location', 'lat', 'lon', 'timestamp']), false) AS valid
  FROM newest
),
landed AS (SELECT DISTINCT folder, file_name FROM downloads)
SELECT p.folder, r.processed OR coalesce(c.complete, false) AS processed,
       (SELECT count(*) FROM manifest m WHERE m.folder = p.folder) AS n_listed,
       (SELECT count(*) FROM landed l WHERE l.folder = p.folder) AS n_landed,
       (SELECT count(*) FROM landed l JOIN validity v USING (file_name)
        WHERE l.folder = p.folder AND v.valid) AS n_valid
FROM pending p JOIN registered r USING (folder) LEFT JOIN completion c USING (folder)"""

FILE_CATALOG_SQL = """
SELECT file_name, try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE AS day,
       regexp_extract(file_name, '^[^_]*_(.*?)_sensor_', 1) AS type_token,
       TRY_CAST(regexp_extract(file_name, '_sensor_([0-9]+)', 1) AS INTEGER) AS sensor_id,
       contains(file_name, 'indoor') AS is_indoor, count(*) AS n_copies,
       min(run_id) AS first_run, max(run_id) AS last_run
FROM raw_files GROUP BY file_name"""

QUERIES = {
    "listing_links": LISTING_LINKS_SQL,
    "discover_folders": DISCOVER_FOLDERS_SQL,
    "validate_run_requests": VALIDATE_RUN_REQUESTS_SQL,
    "folders_in_range": FOLDERS_IN_RANGE_SQL,
    "register_new_folders": REGISTER_NEW_FOLDERS_SQL,
    "pending_folders": PENDING_FOLDERS_SQL,
    "build_download_manifest": BUILD_DOWNLOAD_MANIFEST_SQL,
    "download_outcomes": DOWNLOAD_OUTCOMES_SQL,
    "folder_completion": FOLDER_COMPLETION_SQL,
    "mark_processed_folders": MARK_PROCESSED_FOLDERS_SQL,
    "retry_queue": RETRY_QUEUE_SQL,
    "file_catalog": FILE_CATALOG_SQL,
    "run_for_date_range": RUN_FOR_DATE_RANGE_SQL,
}
