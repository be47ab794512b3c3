"""Reference SQL (DuckDB dialect) stating what the operator jobs return.

Each constant is one statement over the stored tables registered as views
under their own names. They are written independently of the Spark code,
row by row from the rules, and the test suite compares the two.
"""

from __future__ import annotations

# Inventory text times: exactly zero-padded 'yyyy-MM-dd HH:mm'.
TIME_REGEX = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}'"


def parsed(col: str) -> str:
    """SQL for a text time parsed as a timestamp, NULL when it doesn't parse."""
    return f"(CASE WHEN regexp_full_match({col}, {TIME_REGEX}) THEN try_strptime({col}, '%Y-%m-%d %H:%M') END)"


def known(col: str) -> str:
    """SQL for a parsed time that is on or after 1970-01-02, else NULL."""
    p = parsed(col)
    return f"(CASE WHEN {p} >= TIMESTAMP '1970-01-02' THEN {p} END)"


def eligible(cutoff: str = "2026-11-28 00:00", suffixes=(".jar", ".xml"), prefixes=(), targets=(), avoids=()) -> str:
    """SQL predicate for a file row the safe rules allow to clean."""
    cond = [
        "replication > 0",
        f"{known('accesstime')} < TIMESTAMP '{cutoff}'",
        f"{known('modificationtime')} < TIMESTAMP '{cutoff}'",
        "position('/.Trash/' IN '/' || path || '/') = 0",
    ]
    cond += [f"NOT suffix(path, '{s}')" for s in suffixes]
    cond += [f"NOT starts_with(regexp_extract(path, '[^/]*$'), '{p}')" for p in prefixes]
    if targets:
        cond.append("(" + " OR ".join(f"(path = '{t}' OR starts_with(path, '{t}/'))" for t in targets) + ")")
    cond += [f"NOT (path = '{a}' OR starts_with(path, '{a}/'))" for a in avoids]
    return "COALESCE(" + " AND ".join(cond) + ", false)"


FILE_CLEANUP_PLAN_SQL = f"""
SELECT DISTINCT path, filesize, modificationtime, accesstime, username
FROM fsimage WHERE {eligible()}
"""

FILE_CLEANUP_PLAN_LITERAL_SQL = """
SELECT DISTINCT path, filesize, accesstime FROM fsimage
WHERE replication > 0 AND accesstime < '2026-11-28 00:00'
  AND NOT suffix(path, '.jar') AND NOT suffix(path, '.xml')
"""

TARGETED_FILE_CLEANUP_PLAN_SQL = f"""
SELECT DISTINCT path, filesize, modificationtime, accesstime, username
FROM fsimage WHERE {eligible('2026-11-01 00:00', ('.jar', '.xml'), ('_keep',), ('/user',), ('/user/svc_ingest', '/user/hdfs'))}
"""


def expired_dirs_cte(cutoff: str = "2026-11-28 00:00") -> str:
    """CTE list ending in ``ed(dir, hdfs_abs_path, file_count, bytes, last_access)``."""
    return f"""
ed_rows AS (
  SELECT DISTINCT * FROM fsimage WHERE replication > 0 OR (replication IS NULL AND path <> 'Path')
), ed_files AS (
  SELECT path, filesize, accesstime, {eligible(cutoff)} AS ok,
         unnest(range(1, len(string_split(path, '/')))) AS i
  FROM ed_rows
), ed_anc AS (
  SELECT array_to_string(string_split(path, '/')[1:i], '/') AS dir, filesize, accesstime, ok FROM ed_files
), ed AS (
  SELECT dir, 'hdfs://cluster' || dir AS hdfs_abs_path, count(*) AS file_count,
         CAST(sum(filesize) AS BIGINT) AS bytes, max(accesstime) AS last_access
  FROM ed_anc WHERE dir <> '' GROUP BY dir HAVING bool_and(ok)
)"""


EXPIRED_DIRECTORIES_SQL = f"WITH {expired_dirs_cte()} SELECT * FROM ed"

DIRECTORY_EXPIRY_FORECAST_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM fsimage WHERE replication > 0 OR (replication IS NULL AND path <> 'Path')
), f AS (
  SELECT path, filesize, greatest({known('accesstime')}, {known('modificationtime')}) AS last_use,
         NOT {eligible('9998-12-29 00:00')} AS blocked, unnest(range(1, len(string_split(path, '/')))) AS i
  FROM r
), a AS (SELECT array_to_string(string_split(path, '/')[1:i], '/') AS dir, * FROM f)
SELECT dir, count(*) AS file_count, CAST(sum(filesize) AS BIGINT) AS bytes,
       strftime(max(last_use), '%Y-%m-%d %H:%M') AS last_use,
       CASE WHEN NOT bool_or(blocked) THEN CAST(max(last_use) AS DATE) + 4 END AS expires_on,
       bool_or(blocked) AS blocked
FROM a WHERE dir <> '' GROUP BY dir
"""

DIRECTORY_SIZE_ROLLUP_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM fsimage WHERE replication > 0),
a AS (
  SELECT path, filesize, replication, accesstime, modificationtime,
         unnest(range(1, len(string_split(path, '/')))) AS i FROM f
), d AS (
  SELECT array_to_string(string_split(path, '/')[1:i], '/') AS dir, * FROM a
  UNION ALL
  SELECT '/' AS dir, path, filesize, replication, accesstime, modificationtime, 0 FROM f
)
SELECT dir, count(*) AS file_count, CAST(sum(filesize) AS BIGINT) AS bytes,
       CAST(sum(filesize * replication) AS BIGINT) AS replicated_bytes,
       max(CASE WHEN {known('accesstime')} IS NOT NULL THEN accesstime END) AS last_access,
       max(modificationtime) AS last_modified
FROM d WHERE dir <> '' GROUP BY dir
"""

LATEST_FILE_PER_DIR_SQL = f"""
WITH f AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, path, accesstime, {known('accesstime')} AS ts
  FROM fsimage WHERE replication > 0
), k AS (SELECT * FROM f WHERE ts IS NOT NULL)
SELECT dir, arg_min(path, (-epoch_us(ts), path)) AS path, arg_min(accesstime, (-epoch_us(ts), path)) AS accesstime
FROM k GROUP BY dir
"""

TOP_DIRECTORIES_BY_FILES_SQL = """
WITH f AS (SELECT DISTINCT * FROM fsimage WHERE replication > 0),
c AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, count(*) AS files, CAST(sum(filesize) AS BIGINT) AS bytes
  FROM f GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY files DESC, dir ASC) AS INTEGER) AS rank, dir, files, bytes
FROM c ORDER BY files DESC, dir ASC LIMIT 20
"""

SMALL_FILES_REPORT_SQL = """
WITH f AS (SELECT DISTINCT * FROM fsimage WHERE replication > 0)
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
       count(*) FILTER (WHERE filesize < 1048576) AS small_files,
       CAST(coalesce(sum(filesize) FILTER (WHERE filesize < 1048576), 0) AS BIGINT) AS small_bytes,
       count(*) AS total_files
FROM f GROUP BY 1 HAVING count(*) FILTER (WHERE filesize < 1048576) >= 100
"""

QUOTA_USAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM fsimage),
q AS (SELECT DISTINCT path AS dir, nsquota, dsquota FROM r WHERE replication = 0 AND (nsquota > 0 OR dsquota > 0)),
u AS (
  SELECT q.dir, q.nsquota, q.dsquota,
         1 + (SELECT count(*) FROM r WHERE starts_with(r.path, q.dir || '/')) AS names_used,
         (SELECT coalesce(sum(r.filesize * r.replication), 0) FROM r
           WHERE r.replication > 0 AND starts_with(r.path, q.dir || '/')) AS space_used
  FROM q
)
SELECT dir, nsquota, dsquota, CAST(names_used AS BIGINT) AS names_used, CAST(space_used AS BIGINT) AS space_used,
       coalesce(nsquota > 0 AND names_used > nsquota, false) AS over_names,
       coalesce(dsquota > 0 AND space_used > dsquota, false) AS over_space
FROM u
"""

STORAGE_BY_OWNER_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM fsimage WHERE replication > 0)
SELECT username, count(*) AS file_count, CAST(sum(filesize) AS BIGINT) AS bytes,
       CAST(sum(filesize * replication) AS BIGINT) AS replicated_bytes,
       max(CASE WHEN {known('accesstime')} IS NOT NULL THEN accesstime END) AS newest_access
FROM f GROUP BY username
"""

INACTIVE_OWNERS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM fsimage WHERE replication > 0)
SELECT username, count(*) AS file_count, CAST(sum(filesize) AS BIGINT) AS bytes,
       max(CASE WHEN {known('accesstime')} IS NOT NULL THEN accesstime END) AS last_access
FROM f GROUP BY username
HAVING count(*) FILTER (WHERE {known('accesstime')} >= TIMESTAMP '2026-09-02 00:00') = 0
"""

ACCESS_AGE_HISTOGRAM_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM fsimage WHERE replication > 0),
a AS (SELECT filesize, {known('accesstime')} AS ts FROM f),
b AS (
  SELECT filesize, CASE
    WHEN ts IS NULL THEN 'unknown'
    WHEN floor(epoch(TIMESTAMP '2026-12-01 00:00' - ts) / 86400) < 0 THEN 'future'
    WHEN floor(epoch(TIMESTAMP '2026-12-01 00:00' - ts) / 86400) <= 7 THEN '0-7'
    WHEN floor(epoch(TIMESTAMP '2026-12-01 00:00' - ts) / 86400) <= 30 THEN '8-30'
    WHEN floor(epoch(TIMESTAMP '2026-12-01 00:00' - ts) / 86400) <= 90 THEN '31-90'
    WHEN floor(epoch(TIMESTAMP '2026-12-01 00:00' - ts) / 86400) <= 365 THEN '91-365'
    ELSE '366+' END AS bucket FROM a
)
SELECT bucket, count(*) AS file_count, CAST(sum(filesize) AS BIGINT) AS bytes FROM b GROUP BY bucket
"""

TRASH_USAGE_SQL = """
WITH f AS (SELECT DISTINCT * FROM fsimage WHERE replication > 0
           AND regexp_full_match(path, '/user/[^/]+/\\.Trash/[^/]+/.+'))
SELECT split_part(path, '/', 3) AS trash_user, split_part(path, '/', 5) AS checkpoint,
       count(*) AS file_count, CAST(sum(filesize) AS BIGINT) AS bytes, min(modificationtime) AS oldest_modified
FROM f GROUP BY 1, 2
"""

DISTINCT_OWNERS_BY_TREE_SQL = """
SELECT '/' || split_part(path, '/', 2) || '/' || split_part(path, '/', 3) AS tree,
       count(*) AS files, count(DISTINCT username) AS owners
FROM fsimage WHERE replication > 0 AND len(string_split(path, '/')) >= 4 GROUP BY 1
"""

TIME_RANGE_FILTER_SQL = f"""
SELECT DISTINCT path, accesstime FROM fsimage
WHERE replication > 0 AND {known('accesstime')} > TIMESTAMP '2026-11-01 00:00'
  AND {known('accesstime')} < TIMESTAMP '2026-11-08 00:00'
"""

HOUR_WINDOW_FILTER_SQL = f"""
SELECT DISTINCT path, accesstime, CAST(hour({known('accesstime')}) AS INTEGER) AS hour FROM fsimage
WHERE replication > 0 AND {known('accesstime')} IS NOT NULL
  AND (hour({known('accesstime')}) >= 22 OR hour({known('accesstime')}) < 6)
"""

EXPIRY_DATES_SQL = f"""
WITH f AS (SELECT path, CAST({known('accesstime')} AS DATE) AS access_day FROM fsimage
           WHERE replication > 0 AND {known('accesstime')} IS NOT NULL)
SELECT DISTINCT path, access_day, CAST(access_day + INTERVAL 3 DAY AS DATE) AS expiry_day,
       CAST(date_diff('day', DATE '2026-12-01', CAST(access_day + INTERVAL 3 DAY AS DATE)) AS INTEGER) AS days_left
FROM f
"""

PARSE_TIMES_SQL = f"""
SELECT path, {known('modificationtime')} AS modification_ts, {known('accesstime')} AS access_ts,
       ({parsed('modificationtime')} IS NULL OR {parsed('accesstime')} IS NULL) AS bad_time
FROM fsimage
"""

FORMAT_TIMES_SQL = """
SELECT tbl_id, strftime(make_timestamp(CAST(create_time AS BIGINT) * 1000000), '%Y-%m-%d %H:%M') AS created,
       CASE WHEN last_access_time > 0
            THEN strftime(make_timestamp(CAST(last_access_time AS BIGINT) * 1000000), '%Y-%m-%d %H:%M') END AS last_accessed
FROM hms_tbls
"""

# Catalog --------------------------------------------------------------------------------------

TABLES_CTE = """
tc AS (
  SELECT t.tbl_id, d.name AS dbname, t.tbl_name, t.tbl_type, s.location
  FROM hms_tbls t JOIN hms_dbs d ON d.db_id = t.db_id JOIN hms_sds s ON s.sd_id = t.sd_id
), pc AS (
  SELECT p.part_id, p.tbl_id, tc.dbname, tc.tbl_name, p.part_name, tc.location AS table_location,
         ps.location AS own_location,
         coalesce(ps.location, regexp_replace(tc.location, '/+$', '') || '/' || p.part_name) AS part_location
  FROM hms_partitions p JOIN tc ON tc.tbl_id = p.tbl_id JOIN hms_sds ps ON ps.sd_id = p.sd_id
)"""


def same_cluster(col: str) -> str:
    """SQL for the normalised path of an 'hdfs://cluster' location, else NULL."""
    rest = f"substr({col}, length('hdfs://cluster') + 1)"
    collapsed = f"regexp_replace({rest}, '/{{2,}}', '/', 'g')"
    return (
        f"(CASE WHEN lower(split_part({col}, '://', 1)) = 'hdfs' AND position('://' IN {col}) > 0 "
        f"AND regexp_extract({col}, '://([^/]*)', 1) = 'cluster' "
        f"THEN (CASE WHEN {collapsed} = '/' THEN '/' ELSE regexp_replace({collapsed}, '/$', '') END) END)"
    )


OBJECTS_CTE = f"""
{TABLES_CTE}, objs AS (
  SELECT 'table' AS kind, dbname, tbl_name, CAST(NULL AS VARCHAR) AS part_name, tbl_id, location,
         {same_cluster('location')} AS path
  FROM tc WHERE tbl_type <> 'VIRTUAL_VIEW'
  UNION ALL
  SELECT 'partition', dbname, tbl_name, part_name, tbl_id, part_location, {same_cluster('part_location')} FROM pc
)"""

TABLE_CATALOG_SQL = f"""
WITH {TABLES_CTE}, k AS (
  SELECT tbl_id, list(pkey_name ORDER BY integer_idx) AS partition_keys
  FROM (SELECT DISTINCT tbl_id, pkey_name, integer_idx FROM hms_partition_keys) GROUP BY tbl_id
)
SELECT tc.tbl_id, dbname, tbl_name, tbl_type, location, k.tbl_id IS NOT NULL AS is_partitioned,
       coalesce(k.partition_keys, []::VARCHAR[]) AS partition_keys
FROM tc LEFT JOIN k ON k.tbl_id = tc.tbl_id
"""

PARTITION_CATALOG_SQL = f"""
WITH {TABLES_CTE}
SELECT part_id, dbname, tbl_name, part_name, table_location, own_location, part_location,
       coalesce(own_location IS NOT NULL AND
         regexp_replace(regexp_replace(own_location, '([^:])/{{2,}}', '\\1/', 'g'), '/$', '') <>
         regexp_replace(regexp_replace(regexp_replace(table_location, '/+$', '') || '/' || part_name,
                        '([^:])/{{2,}}', '\\1/', 'g'), '/$', ''), own_location IS NOT NULL) AS relocated
FROM pc
"""

LOCATION_NORMALISE_SQL = """
WITH s AS (
  SELECT sd_id, location, position('://' IN location) > 0 AS has_scheme,
         substr(location, position('://' IN location) + 3) AS rest FROM hms_sds
), p AS (
  SELECT sd_id, location,
         CASE WHEN has_scheme THEN lower(split_part(location, '://', 1)) END AS scheme,
         CASE WHEN has_scheme THEN (CASE WHEN position('/' IN rest) > 0
              THEN substr(rest, 1, position('/' IN rest) - 1) ELSE rest END) END AS authority,
         CASE WHEN has_scheme THEN (CASE WHEN position('/' IN rest) > 0
              THEN substr(rest, position('/' IN rest)) ELSE '' END) ELSE location END AS raw
  FROM s
)
SELECT sd_id, location, scheme, authority,
       CASE WHEN regexp_replace(raw, '/{2,}', '/', 'g') = '/' THEN '/'
            ELSE regexp_replace(regexp_replace(raw, '/{2,}', '/', 'g'), '/$', '') END AS path,
       coalesce(scheme = 'hdfs' AND authority = 'cluster', false) AS same_cluster
FROM p
"""

SHARED_LOCATIONS_SQL = f"""
WITH {OBJECTS_CTE}, n AS (
  SELECT path, CASE WHEN kind = 'table' THEN dbname || '.' || tbl_name
                    ELSE dbname || '.' || tbl_name || '/' || part_name END AS name
  FROM objs WHERE path IS NOT NULL
)
SELECT path, count(*) AS object_count, list(name ORDER BY name) AS objects FROM n GROUP BY path HAVING count(*) >= 2
"""

MISSING_LOCATIONS_SQL = f"""
WITH {OBJECTS_CTE}
SELECT kind, dbname, tbl_name, part_name, location FROM objs
WHERE path IS NOT NULL AND path NOT IN (SELECT path FROM fsimage)
"""

ORPHAN_DIRECTORIES_SQL = f"""
WITH {OBJECTS_CTE}, claimed AS (SELECT DISTINCT path FROM objs WHERE path IS NOT NULL),
dbp AS (SELECT {same_cluster('db_location_uri')} AS path FROM hms_dbs),
d AS (SELECT DISTINCT path AS dir FROM fsimage WHERE replication = 0 AND starts_with(path, '/warehouse/')),
cand AS (
  SELECT dir FROM d
  WHERE dir NOT IN (SELECT path FROM dbp WHERE path IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM claimed c WHERE c.path = d.dir OR starts_with(d.dir, c.path || '/')
                    OR starts_with(c.path, d.dir || '/'))
), top AS (
  SELECT dir FROM cand WHERE regexp_extract(dir, '^(.*)/[^/]*$', 1) NOT IN (SELECT dir FROM cand)
), f AS (SELECT DISTINCT * FROM fsimage WHERE replication > 0)
SELECT top.dir, count(f.path) AS file_count, CAST(coalesce(sum(f.filesize), 0) AS BIGINT) AS bytes,
       max(f.accesstime) AS last_access
FROM top LEFT JOIN f ON starts_with(f.path, top.dir || '/') GROUP BY top.dir
"""

CATALOG_USAGE_SQL = f"""
WITH {OBJECTS_CTE}, paths AS (SELECT DISTINCT tbl_id, path FROM objs WHERE path IS NOT NULL),
f AS (SELECT DISTINCT * FROM fsimage WHERE replication > 0),
hits AS (
  SELECT DISTINCT paths.tbl_id, f.path, f.filesize, f.accesstime, f.modificationtime, f.replication,
         f.username, f.permission
  FROM paths JOIN f ON f.path = paths.path OR starts_with(f.path, paths.path || '/')
), u AS (
  SELECT tbl_id, count(*) AS file_count, sum(filesize) AS bytes,
         max(CASE WHEN {known('accesstime')} IS NOT NULL THEN accesstime END) AS last_access,
         max(modificationtime) AS last_modified
  FROM hits GROUP BY tbl_id
)
SELECT tc.dbname, tc.tbl_name, coalesce(u.file_count, 0) AS file_count, CAST(coalesce(u.bytes, 0) AS BIGINT) AS bytes,
       u.last_access, u.last_modified
FROM tc LEFT JOIN u ON u.tbl_id = tc.tbl_id WHERE tc.tbl_type <> 'VIRTUAL_VIEW'
"""

FILE_TABLE_ATTRIBUTION_SQL = f"""
WITH {OBJECTS_CTE}, o AS (SELECT kind, dbname, tbl_name, part_name, path AS anc FROM objs WHERE path IS NOT NULL),
f AS (SELECT DISTINCT path FROM fsimage WHERE replication > 0),
pre AS (SELECT path, unnest(range(1, len(string_split(path, '/')))) AS i FROM f),
a AS (SELECT path, array_to_string(string_split(path, '/')[1:i], '/') AS anc FROM pre),
c AS (SELECT a.path, o.kind, o.dbname, o.tbl_name, o.part_name, length(o.anc) AS len FROM a JOIN o ON o.anc = a.anc)
SELECT DISTINCT path, kind, dbname, tbl_name, part_name
FROM (SELECT *, max(len) OVER (PARTITION BY path) AS best FROM c) WHERE len = best
"""

PARTITION_DAY_GAPS_SQL = """
WITH seg AS (
  SELECT p.tbl_id, unnest(string_split(p.part_name, '/')) AS s FROM hms_partitions p
), dt AS (
  SELECT DISTINCT tbl_id, try_strptime(substr(s, 4), '%Y-%m-%d')::DATE AS day FROM seg
  WHERE starts_with(s, 'dt=') AND regexp_full_match(substr(s, 4), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), ok AS (SELECT * FROM dt WHERE day IS NOT NULL),
span AS (SELECT tbl_id, min(day) AS lo, max(day) AS hi FROM ok GROUP BY tbl_id HAVING count(*) >= 2),
days AS (SELECT tbl_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT d.name AS dbname, t.tbl_name, days.day AS missing_day
FROM days JOIN hms_tbls t ON t.tbl_id = days.tbl_id JOIN hms_dbs d ON d.db_id = t.db_id
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.tbl_id = days.tbl_id AND ok.day = days.day)
"""

# Outcome log ------------------------------------------------------------------------------------

OUTCOME_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM cleanup_outcomes)
SELECT run_id, action, status, count(*) AS steps, count(DISTINCT target) AS distinct_targets
FROM d GROUP BY 1, 2, 3
"""

OUTCOME_LATEST_STATUS_SQL = """
WITH r AS (
  SELECT *, CASE status WHEN 'succeeded' THEN 1 WHEN 'already_done' THEN 2 WHEN 'skipped' THEN 3
                        WHEN 'failed' THEN 4 ELSE 5 END AS rk
  FROM cleanup_outcomes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, action, target ORDER BY event_time DESC, rk) AS n,
         count(DISTINCT event_time) OVER (PARTITION BY run_id, action, target) AS attempts,
         bool_or(status = 'failed') OVER (PARTITION BY run_id, action, target) AS ever_failed
  FROM r
)
SELECT run_id, action, target, status, event_time, attempts, ever_failed FROM ranked WHERE n = 1
"""

RESTORE_PLAN_SQL = """
SELECT DISTINCT destination AS src, target AS dst FROM cleanup_outcomes
WHERE run_id = 'run-20261120-0300' AND action = 'trash' AND status IN ('succeeded', 'already_done')
  AND destination IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cleanup_outcomes WHERE run_id = 'run-20261120-0300' AND action = 'purge'
                  AND status = 'succeeded' AND target = '/user/hdfs/.Trash/run-20261120-0300')
"""

TRASH_PURGE_PLAN_SQL = """
WITH t AS (
  SELECT run_id, max(event_time) AS last_trash_time, count(DISTINCT target) AS moved_items
  FROM cleanup_outcomes WHERE action = 'trash' AND status IN ('succeeded', 'already_done') GROUP BY run_id
)
SELECT run_id, '/user/hdfs/.Trash/' || run_id AS folder, last_trash_time, moved_items FROM t
WHERE last_trash_time <= TIMESTAMPTZ '2026-11-30 18:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM cleanup_outcomes o WHERE o.run_id = t.run_id AND o.action = 'purge'
                  AND o.status = 'succeeded' AND o.target = '/user/hdfs/.Trash/' || t.run_id)
"""

EMPTY_DIRECTORY_PRUNE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM fsimage),
planned AS (SELECT DISTINCT path FROM fsimage WHERE {eligible()}),
remaining AS (
  SELECT DISTINCT path FROM r WHERE (replication > 0 OR replication IS NULL) AND path NOT IN (SELECT path FROM planned)
), d AS (
  SELECT path AS dir, bool_and(path <> '/' AND position('/.Trash/' IN '/' || path || '/') = 0
                                AND NOT (coalesce(nsquota, 0) > 0 OR coalesce(dsquota, 0) > 0)) AS allowed
  FROM r WHERE replication = 0 GROUP BY path
), kept AS (SELECT dir FROM d WHERE NOT allowed),
blockers AS (
  SELECT DISTINCT array_to_string(string_split(path, '/')[1:i], '/') AS dir
  FROM (SELECT path, unnest(range(1, len(string_split(path, '/')))) AS i FROM remaining)
  UNION
  SELECT DISTINCT array_to_string(string_split(dir, '/')[1:i], '/')
  FROM (SELECT dir, unnest(range(1, len(string_split(dir, '/')))) AS i FROM kept)
)
SELECT dir, CAST(len(list_filter(string_split(dir, '/'), lambda s: s <> '')) AS INTEGER) AS depth
FROM d WHERE allowed AND dir NOT IN (SELECT dir FROM blockers WHERE dir IS NOT NULL)
"""


def partition_pairs_cte(source: str, key_cols: str) -> str:
    """CTE list ending in ``pairs(<key_cols>, part_name, pos, key, value)`` decoded from ``source``."""
    return f"""
seg AS (
  SELECT {key_cols}, part_name, i AS pos, string_split(part_name, '/')[i] AS s
  FROM (SELECT {key_cols}, part_name, unnest(range(1, len(string_split(part_name, '/')) + 1)) AS i FROM {source})
), pairs AS (
  SELECT {key_cols}, part_name, pos,
         url_decode(CASE WHEN position('=' IN s) > 0 THEN substr(s, 1, position('=' IN s) - 1) ELSE s END) AS key,
         CASE WHEN position('=' IN s) > 0 THEN url_decode(substr(s, position('=' IN s) + 1)) END AS value
  FROM seg
)"""


# One pair rendered as `key`='value', with a backslash before each backslash and single quote.
PAIR_EXPR = (
    "'`' || replace(key, '`', '``') || '`=' || chr(39) || "
    "replace(replace(coalesce(value, ''), chr(92), chr(92) || chr(92)), chr(39), chr(92) || chr(39)) || chr(39)"
)
CLAUSE_EXPR = f"string_agg({PAIR_EXPR}, ', ' ORDER BY pos)"

PARTITION_SPEC_SQL = f"""
WITH {partition_pairs_cte('hms_partitions', 'part_id')}
SELECT part_id, list({{'key': key, 'value': value}} ORDER BY pos) AS spec, {CLAUSE_EXPR} AS clause
FROM pairs GROUP BY part_id
"""

PARTITION_KEY_CONSISTENCY_SQL = f"""
WITH {partition_pairs_cte('hms_partitions', 'part_id, tbl_id')},
names AS (SELECT part_id, tbl_id, list(lower(key) ORDER BY pos) AS keys FROM pairs GROUP BY part_id, tbl_id),
tk AS (
  SELECT tbl_id, list(lower(pkey_name) ORDER BY integer_idx) AS keys
  FROM (SELECT DISTINCT tbl_id, pkey_name, integer_idx FROM hms_partition_keys) GROUP BY tbl_id
),
vals AS (SELECT DISTINCT part_id, integer_idx, part_key_val FROM hms_partition_key_vals),
bad_values AS (
  SELECT DISTINCT p.part_id FROM pairs p
  LEFT JOIN vals v ON v.part_id = p.part_id AND v.integer_idx = p.pos - 1
  WHERE p.value IS NULL OR v.part_key_val IS NULL OR v.part_key_val <> p.value
),
checked AS (
  SELECT n.part_id, n.tbl_id,
         CASE WHEN tk.keys IS NULL OR n.keys <> tk.keys THEN 'keys'
              WHEN n.part_id IN (SELECT part_id FROM bad_values) THEN 'values' END AS problem
  FROM names n LEFT JOIN tk ON tk.tbl_id = n.tbl_id
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""

_TRASH_FOLDER = "'/user/hdfs/.Trash/' || split_part(path, '/', 5)"

PURGE_AUDIT_RECONCILE_SQL = f"""
WITH log AS (
  SELECT DISTINCT action, status,
         rtrim(regexp_replace(target, '/+', '/', 'g'), '/') AS target,
         rtrim(regexp_replace(destination, '/+', '/', 'g'), '/') AS destination
  FROM cleanup_outcomes
), items AS (
  SELECT DISTINCT destination AS path FROM log
  WHERE action = 'trash' AND status IN ('succeeded', 'already_done') AND starts_with(destination, '/user/hdfs/.Trash/')
    AND destination NOT IN (SELECT target FROM log WHERE action = 'restore' AND status = 'succeeded' AND target IS NOT NULL)
), found AS (
  SELECT rtrim(regexp_replace(path, '/+', '/', 'g'), '/') AS path, is_dir, size FROM trash_listing
  WHERE starts_with(regexp_replace(path, '/+', '/', 'g'), '/user/hdfs/.Trash/')
), above AS (
  SELECT DISTINCT path, unnest([array_to_string(string_split(path, '/')[1:i], '/') FOR i IN range(5, len(string_split(path, '/')) + 1)]) AS top
  FROM found WHERE NOT is_dir
), covered AS (SELECT DISTINCT a.path FROM above a JOIN items i ON i.path = a.top),
purged AS (
  SELECT DISTINCT target AS path FROM log
  WHERE action = 'purge' AND status = 'succeeded' AND regexp_full_match(target, '/user/hdfs/[.]Trash/[^/]+')
), logged AS (
  SELECT {_TRASH_FOLDER} AS folder, count(*) AS logged_items,
         count(*) FILTER (WHERE path NOT IN (SELECT path FROM found)) AS missing_items
  FROM items GROUP BY 1
), held AS (
  SELECT {_TRASH_FOLDER} AS folder, count(*) AS listed, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
         count(*) FILTER (WHERE NOT is_dir AND path NOT IN (SELECT path FROM covered)) AS unlogged_files
  FROM found GROUP BY 1
), folders AS (SELECT path AS folder FROM purged UNION SELECT folder FROM logged UNION SELECT folder FROM held),
rows AS (
  SELECT folder, folder IN (SELECT path FROM purged) AS purged, coalesce(logged_items, 0) AS logged_items,
         coalesce(missing_items, 0) AS missing_items, coalesce(listed, 0) AS listed, coalesce(bytes, 0) AS bytes,
         coalesce(unlogged_files, 0) AS unlogged_files
  FROM folders LEFT JOIN logged USING (folder) LEFT JOIN held USING (folder)
)
SELECT *, CASE WHEN purged THEN listed = 0 ELSE missing_items = 0 AND unlogged_files = 0 END AS agrees FROM rows
"""
