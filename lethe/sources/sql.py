"""Reference SQL (DuckDB dialect) stating what the source jobs return.

Written from the parsing rules, independently of the Spark code; the test
suite compares each job with its statement.
"""

from __future__ import annotations

from lethe.operators.sql import TIME_REGEX, known

EXCLUSION_LIST_SCAN_SQL = """
SELECT DISTINCT lower(trim(line, ' ' || chr(9) || chr(13) || chr(10))) AS qualified_name
FROM avoid_table_lines WHERE lower(trim(line, ' ' || chr(9) || chr(13) || chr(10))) <> ''
"""

SNAPSHOT_LATEST_SQL = """
SELECT dump_file, CAST(substr(dump_file, 9) AS BIGINT) AS image_no, count(*) AS line_count
FROM fsimage_dumps WHERE regexp_full_match(dump_file, 'fsimage_[0-9]+')
GROUP BY dump_file ORDER BY CAST(substr(dump_file, 9) AS DECIMAL(38, 0)) DESC LIMIT 1
"""


def _num(expr: str, typ: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END)"


def _time(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, {TIME_REGEX}) THEN try_strptime({expr}, '%Y-%m-%d %H:%M') END)"


PARSED_LINES_CTE = f"""
sp AS (
  SELECT dump_file, line_no, string_split(line, ',') AS f, len(string_split(line, ',')) AS n FROM fsimage_dumps
  WHERE starts_with(dump_file, 'fsimage') AND NOT suffix(dump_file, '.md5')
), typed AS (
  SELECT dump_file, line_no, f[1] AS first, n,
         array_to_string(f[1:n - 11], ',') AS path,
         {_num('f[n - 10]', 'INTEGER')} AS replication,
         {_time('f[n - 9]')} AS modificationtime,
         {_time('f[n - 8]')} AS accesstime,
         {_num('f[n - 7]', 'BIGINT')} AS preferredblocksize,
         {_num('f[n - 6]', 'INTEGER')} AS blockscount,
         {_num('f[n - 5]', 'BIGINT')} AS filesize,
         {_num('f[n - 4]', 'BIGINT')} AS nsquota,
         {_num('f[n - 3]', 'BIGINT')} AS dsquota,
         f[n - 2] AS permission, f[n - 1] AS username, f[n] AS groupname
  FROM sp
), scanned AS (
  SELECT dump_file, line_no,
         CASE WHEN first = 'Path' THEN 'header'
              WHEN n >= 12 AND replication IS NOT NULL AND modificationtime IS NOT NULL AND accesstime IS NOT NULL
                   AND preferredblocksize IS NOT NULL AND blockscount IS NOT NULL AND filesize IS NOT NULL
                   AND nsquota IS NOT NULL AND dsquota IS NOT NULL THEN 'ok'
              ELSE 'bad' END AS status,
         * EXCLUDE (dump_file, line_no, first, n)
  FROM typed
)"""

INVENTORY_SCAN_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT dump_file, line_no, status,
       CASE WHEN status = 'ok' THEN path END AS path,
       CASE WHEN status = 'ok' THEN replication END AS replication,
       CASE WHEN status = 'ok' THEN modificationtime END AS modificationtime,
       CASE WHEN status = 'ok' THEN accesstime END AS accesstime,
       CASE WHEN status = 'ok' THEN preferredblocksize END AS preferredblocksize,
       CASE WHEN status = 'ok' THEN blockscount END AS blockscount,
       CASE WHEN status = 'ok' THEN filesize END AS filesize,
       CASE WHEN status = 'ok' THEN nsquota END AS nsquota,
       CASE WHEN status = 'ok' THEN dsquota END AS dsquota,
       CASE WHEN status = 'ok' THEN permission END AS permission,
       CASE WHEN status = 'ok' THEN username END AS username,
       CASE WHEN status = 'ok' THEN groupname END AS groupname
FROM scanned
"""

COMPLETE_CTE = """
complete AS (
  SELECT DISTINCT dump_file, CAST(substr(dump_file, 9) AS DECIMAL(38, 0)) AS image_no FROM fsimage_dumps
  WHERE regexp_full_match(dump_file, 'fsimage_[0-9]+')
), ranked AS (SELECT *, row_number() OVER (ORDER BY image_no DESC) AS r FROM complete)"""

FSIMAGE_INGEST_SQL = f"""
WITH {PARSED_LINES_CTE}, {COMPLETE_CTE}
SELECT DISTINCT path, replication, modificationtime, accesstime, preferredblocksize, blockscount, filesize,
       nsquota, dsquota, permission, username, groupname
FROM scanned WHERE status = 'ok' AND dump_file = (SELECT dump_file FROM ranked WHERE r = 1)
"""

INVENTORY_HISTORY_MERGE_SQL = f"""
WITH {PARSED_LINES_CTE}, {COMPLETE_CTE}, ok AS (
  SELECT s.*, c.image_no FROM scanned s JOIN complete c ON c.dump_file = s.dump_file WHERE s.status = 'ok'
)
SELECT path, CAST(min(image_no) AS BIGINT) AS first_image, CAST(max(image_no) AS BIGINT) AS last_image,
       max(image_no) = (SELECT max(image_no) FROM complete) AS in_latest,
       max(accesstime) FILTER (WHERE accesstime >= TIMESTAMP '1970-01-02') AS last_access,
       arg_max(modificationtime, (image_no, line_no)) AS last_modified
FROM ok GROUP BY path
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {PARSED_LINES_CTE}, {COMPLETE_CTE}, ok AS (
  SELECT s.*, r.r FROM scanned s JOIN ranked r ON r.dump_file = s.dump_file
  WHERE s.status = 'ok' AND r.r <= 2 AND (SELECT count(*) FROM complete) >= 2
), last AS (
  SELECT r, path, arg_max(replication, line_no) AS replication, arg_max(modificationtime, line_no) AS mt,
         arg_max(filesize, line_no) AS filesize, arg_max(permission, line_no) AS permission,
         arg_max(accesstime, line_no) AS at
  FROM ok GROUP BY r, path
), n AS (SELECT * FROM last WHERE r = 1), o AS (SELECT * FROM last WHERE r = 2),
j AS (
  SELECT coalesce(n.path, o.path) AS path,
    CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
         WHEN n.replication IS DISTINCT FROM o.replication OR n.mt IS DISTINCT FROM o.mt
           OR n.filesize IS DISTINCT FROM o.filesize OR n.permission IS DISTINCT FROM o.permission THEN 'modified'
         WHEN n.at IS DISTINCT FROM o.at THEN 'read' END AS change,
    o.at AS old_accesstime, n.at AS new_accesstime
  FROM n FULL JOIN o ON n.path = o.path
)
SELECT * FROM j WHERE change IS NOT NULL
"""

INVENTORY_PUBLISH_SQL = f"""
SELECT '2026-12-01' AS snapshot, path, replication,
       {known('modificationtime')} AS modificationtime, {known('accesstime')} AS accesstime,
       preferredblocksize, blockscount, filesize, nsquota, dsquota, permission, username, groupname
FROM fsimage WHERE path <> 'Path' AND replication IS NOT NULL
"""
