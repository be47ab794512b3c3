"""Reference SQL (DuckDB dialect) stating what the cleanup plan jobs return.

Written from the plan rules, independently of the Spark code; the test
suite compares each job with its statement.
"""

from __future__ import annotations

from lethe.operators.sql import CLAUSE_EXPR, TABLES_CTE, eligible, expired_dirs_cte, known, partition_pairs_cte
from lethe.sources.sql import COMPLETE_CTE, PARSED_LINES_CTE

ROOT = "hdfs://cluster"


def cluster_path(col: str) -> str:
    """SQL for the normalised path of a location that starts with 'hdfs://cluster/'."""
    rest = f"substr({col}, {len(ROOT) + 1})"
    return f"(CASE WHEN starts_with({col}, '{ROOT}/') THEN regexp_replace(regexp_replace({rest}, '/+', '/', 'g'), '/$', '') END)"


PLAN_CTE = f"""
{expired_dirs_cte()}, {TABLES_CTE},
plp AS (
  SELECT p.part_id, p.tbl_id, tc.dbname, tc.tbl_name, p.part_name,
         coalesce(ps.location, regexp_replace(tc.location, '/+$', '') || '/' || p.part_name) AS part_location
  FROM hms_partitions p JOIN tc ON tc.tbl_id = p.tbl_id LEFT JOIN hms_sds ps ON ps.sd_id = p.sd_id
), pobjs AS (
  SELECT 'table' AS kind, t.tbl_id AS id, t.tbl_id, {cluster_path('s.location')} AS path
  FROM hms_tbls t JOIN hms_sds s ON s.sd_id = t.sd_id
  UNION ALL
  SELECT 'partition', part_id, tbl_id, {cluster_path('part_location')} FROM plp
), tplan AS (
  SELECT c.dbname, c.tbl_name, c.location, e.file_count, e.bytes, e.last_access
  FROM tc c JOIN ed e ON e.dir = {cluster_path('c.location')}
  WHERE c.tbl_type <> 'VIRTUAL_VIEW'
    AND c.tbl_id NOT IN (SELECT tbl_id FROM hms_partition_keys)
    AND NOT EXISTS (
      SELECT 1 FROM pobjs o WHERE o.path IS NOT NULL AND NOT (o.kind = 'table' AND o.id = c.tbl_id)
        AND (o.path = e.dir OR starts_with(o.path, e.dir || '/') OR starts_with(e.dir, o.path || '/')))
), pplan AS (
  SELECT c.dbname, c.tbl_name, c.part_name, c.part_location, e.file_count, e.bytes, e.last_access
  FROM plp c JOIN ed e ON e.dir = {cluster_path('c.part_location')}
  WHERE NOT EXISTS (SELECT 1 FROM pobjs o WHERE o.path = e.dir AND NOT (o.kind = 'partition' AND o.id = c.part_id))
    AND NOT EXISTS (SELECT 1 FROM pobjs o WHERE o.kind = 'table' AND o.tbl_id <> c.tbl_id
                    AND starts_with(e.dir, o.path || '/'))
), fplan AS (
  SELECT DISTINCT path, filesize, modificationtime, accesstime, username FROM fsimage WHERE {eligible()}
), lit_dirs AS (
  SELECT DISTINCT '{ROOT}' || regexp_extract(path, '^(.*)/[^/]*$', 1) AS abs_dir FROM fsimage
  WHERE replication > 0 AND accesstime < '2026-11-28 00:00' AND NOT suffix(path, '.jar') AND NOT suffix(path, '.xml')
), tlit AS (
  SELECT DISTINCT dbname, tbl_name, location FROM tc
  WHERE tbl_id NOT IN (SELECT tbl_id FROM hms_partition_keys) AND location IN (SELECT abs_dir FROM lit_dirs)
), plit AS (
  SELECT DISTINCT tc.dbname, tc.tbl_name, p.part_name, tc.location || '/' || p.part_name AS part_location
  FROM hms_partitions p JOIN tc ON tc.tbl_id = p.tbl_id
  WHERE tc.location || '/' || p.part_name IN (SELECT abs_dir FROM lit_dirs)
)"""

TABLE_CLEANUP_PLAN_SQL = f"WITH {PLAN_CTE} SELECT * FROM tplan"

PARTITION_CLEANUP_PLAN_SQL = f"WITH {PLAN_CTE} SELECT * FROM pplan"

COMBINED_CLEANUP_PLAN_SQL = f"""
WITH {PLAN_CTE}
SELECT 'file' AS kind, NULL AS dbname, NULL AS tbl_name, NULL AS part_name, path AS location,
       accesstime AS last_access, 1 AS file_count, filesize AS bytes FROM fplan
UNION ALL
SELECT 'table', dbname, tbl_name, NULL, location, last_access, file_count, bytes FROM tplan
UNION ALL
SELECT 'partition', dbname, tbl_name, part_name, part_location, last_access, file_count, bytes FROM pplan
"""

CLEANUP_PLAN_WITH_EXCLUSIONS_SQL = f"""
WITH {PLAN_CTE}, ex AS (
  SELECT DISTINCT lower(trim(line, ' ' || chr(9) || chr(13) || chr(10))) AS qn FROM avoid_table_lines
)
SELECT 'table' AS kind, dbname, tbl_name, NULL AS part_name, location FROM tplan
WHERE lower(dbname) NOT IN ('tmp', 'sandbox') AND lower(dbname || '.' || tbl_name) NOT IN (SELECT qn FROM ex)
UNION ALL
SELECT 'partition', dbname, tbl_name, part_name, part_location FROM pplan
WHERE lower(dbname) NOT IN ('tmp', 'sandbox') AND lower(dbname || '.' || tbl_name) NOT IN (SELECT qn FROM ex)
"""

TABLE_CLEANUP_PLAN_LITERAL_SQL = f"WITH {PLAN_CTE} SELECT * FROM tlit"

PARTITION_CLEANUP_PLAN_LITERAL_SQL = f"WITH {PLAN_CTE} SELECT * FROM plit"

LITERAL_VS_SAFE_DIFF_SQL = f"""
WITH {PLAN_CTE}, flit AS (
  SELECT DISTINCT path FROM fsimage
  WHERE replication > 0 AND accesstime < '2026-11-28 00:00' AND NOT suffix(path, '.jar') AND NOT suffix(path, '.xml')
), pairs AS (
  SELECT 'file' AS kind, l.path AS litem, s.path AS sitem
  FROM flit l FULL JOIN (SELECT DISTINCT path FROM fplan) s ON l.path = s.path
  UNION ALL
  SELECT 'table', l.item, s.item
  FROM (SELECT DISTINCT dbname || '.' || tbl_name AS item FROM tlit) l
  FULL JOIN (SELECT DISTINCT dbname || '.' || tbl_name AS item FROM tplan) s ON l.item = s.item
  UNION ALL
  SELECT 'partition', l.item, s.item
  FROM (SELECT DISTINCT dbname || '.' || tbl_name || '/' || part_name AS item FROM plit) l
  FULL JOIN (SELECT DISTINCT dbname || '.' || tbl_name || '/' || part_name AS item FROM pplan) s ON l.item = s.item
)
SELECT kind, coalesce(litem, sitem) AS item, litem IS NOT NULL AS in_literal, sitem IS NOT NULL AS in_safe
FROM pairs WHERE (litem IS NULL) <> (sitem IS NULL)
"""

TABLE_DROP_STATEMENTS_SQL = f"""
WITH {PLAN_CTE}
SELECT dbname, tbl_name,
       'DROP TABLE IF EXISTS `' || replace(dbname, '`', '``') || '`.`' || replace(tbl_name, '`', '``') || '`' AS statement
FROM tplan
"""

RECLAIMABLE_SPACE_BY_DATABASE_SQL = f"""
WITH {PLAN_CTE}, items AS (
  SELECT dbname, 1 AS t, 0 AS p, file_count, bytes FROM tplan
  UNION ALL SELECT dbname, 0, 1, file_count, bytes FROM pplan
)
SELECT dbname, CAST(sum(t) AS BIGINT) AS tables, CAST(sum(p) AS BIGINT) AS partitions,
       CAST(sum(file_count) AS BIGINT) AS files, CAST(sum(bytes) AS BIGINT) AS bytes
FROM items GROUP BY dbname
"""

NESTED_TARGET_REDUCTION_SQL = f"""
WITH {PLAN_CTE}, items AS (
  SELECT DISTINCT kind, path FROM (
    SELECT 'file' AS kind, path FROM fplan
    UNION ALL SELECT 'table', {cluster_path('location')} FROM tplan
    UNION ALL SELECT 'partition', {cluster_path('part_location')} FROM pplan
  ) WHERE path IS NOT NULL
)
SELECT kind, path FROM items i
WHERE NOT EXISTS (SELECT 1 FROM items o WHERE starts_with(i.path, o.path || '/'))
"""

LITERAL_PLAN_HAZARDS_SQL = f"""
WITH {PLAN_CTE}, items AS (
  SELECT 'table' AS kind, dbname || '.' || tbl_name AS item, location FROM tlit
  UNION ALL
  SELECT 'partition', dbname || '.' || tbl_name || '/' || part_name, part_location FROM plit
), ip AS (
  SELECT DISTINCT kind, item, substr(location, {len(ROOT) + 1}) AS dir FROM items WHERE starts_with(location, '{ROOT}')
), f AS (
  SELECT DISTINCT * FROM fsimage WHERE replication > 0
), c AS (
  SELECT ip.kind, ip.item,
    count(*) FILTER (WHERE {known('f.accesstime')} >= TIMESTAMP '2026-11-28 00:00'
                      OR {known('f.modificationtime')} >= TIMESTAMP '2026-11-28 00:00') AS fresh_files,
    count(*) FILTER (WHERE suffix(f.path, '.jar') OR suffix(f.path, '.xml')) AS protected_files,
    count(*) FILTER (WHERE {known('f.accesstime')} IS NULL) AS unknown_files
  FROM ip JOIN f ON starts_with(f.path, ip.dir || '/') GROUP BY ip.kind, ip.item
)
SELECT * FROM c WHERE fresh_files > 0 OR protected_files > 0 OR unknown_files > 0
"""

OPTION_SET_VALIDATION_SQL = """
WITH e AS (
  SELECT option_set, expire, hdfsroot,
         [trim(x) FOR x IN string_split(coalesce(target_path, ''), ',')] AS tp, target_path IS NULL AS tpn,
         [trim(x) FOR x IN string_split(coalesce(avoid_path, ''), ',')] AS ap, avoid_path IS NULL AS apn,
         list_concat(
           CASE WHEN target_path IS NULL THEN [] ELSE [trim(x) FOR x IN string_split(target_path, ',')] END,
           CASE WHEN avoid_path IS NULL THEN [] ELSE [trim(x) FOR x IN string_split(avoid_path, ',')] END,
           CASE WHEN avoid_suffix IS NULL THEN [] ELSE [trim(x) FOR x IN string_split(avoid_suffix, ',')] END,
           CASE WHEN avoid_prefix IS NULL THEN [] ELSE [trim(x) FOR x IN string_split(avoid_prefix, ',')] END,
           CASE WHEN avoid_dbs IS NULL THEN [] ELSE [trim(x) FOR x IN string_split(avoid_dbs, ',')] END,
           CASE WHEN avoid_tbls IS NULL THEN [] ELSE [trim(x) FOR x IN string_split(avoid_tbls, ',')] END
         ) AS all_entries
  FROM clean_options
), codes AS (
  SELECT option_set, list_sort(list_distinct(list_filter([
    CASE WHEN expire IS NULL THEN 'expire_missing' END,
    CASE WHEN expire IS NOT NULL AND NOT regexp_full_match(trim(expire), '[+-]?[0-9]+') THEN 'expire_not_integer' END,
    CASE WHEN regexp_full_match(trim(expire), '[+-]?[0-9]+') AND CAST(trim(expire) AS HUGEINT) <= 0
         THEN 'expire_not_positive' END,
    CASE WHEN list_contains(all_entries, '') THEN 'empty_entry' END,
    CASE WHEN (NOT tpn AND len(list_filter(tp, lambda x: x <> '' AND NOT starts_with(x, '/'))) > 0)
           OR (NOT apn AND len(list_filter(ap, lambda x: x <> '' AND NOT starts_with(x, '/'))) > 0)
         THEN 'relative_path' END,
    CASE WHEN hdfsroot IS NOT NULL AND NOT regexp_full_match(hdfsroot, 'hdfs://[^/]+') THEN 'bad_root' END
  ], lambda x: x IS NOT NULL))) AS problems
  FROM e
)
SELECT option_set, len(problems) = 0 AS valid, problems FROM codes
"""

PARTITION_DROP_STATEMENTS_SQL = f"""
WITH {PLAN_CTE}, {partition_pairs_cte('(SELECT DISTINCT dbname, tbl_name, part_name FROM pplan)', 'dbname, tbl_name')},
clauses AS (SELECT dbname, tbl_name, part_name, {CLAUSE_EXPR} AS clause FROM pairs GROUP BY dbname, tbl_name, part_name)
SELECT p.dbname, p.tbl_name, p.part_name,
       'ALTER TABLE `' || replace(p.dbname, '`', '``') || '`.`' || replace(p.tbl_name, '`', '``')
       || '` DROP IF EXISTS PARTITION (' || c.clause || ')' AS statement
FROM pplan p JOIN clauses c ON c.dbname = p.dbname AND c.tbl_name = p.tbl_name AND c.part_name = p.part_name
"""

OWNER_CLEANUP_NOTICE_SQL = f"""
WITH {PLAN_CTE}, own AS (
  SELECT d.name AS dbname, t.tbl_name, t.owner FROM hms_tbls t JOIN hms_dbs d ON d.db_id = t.db_id
), items AS (
  SELECT username AS owner, 1 AS files, filesize AS file_bytes, 0 AS tables, 0 AS partitions, 0 AS object_bytes
  FROM fplan
  UNION ALL
  SELECT o.owner, 0, 0, 1, 0, p.bytes FROM tplan p JOIN own o USING (dbname, tbl_name)
  UNION ALL
  SELECT o.owner, 0, 0, 0, 1, p.bytes FROM pplan p JOIN own o USING (dbname, tbl_name)
)
SELECT owner, CAST(sum(files) AS BIGINT) AS files, CAST(sum(file_bytes) AS BIGINT) AS file_bytes,
       CAST(sum(tables) AS BIGINT) AS tables, CAST(sum(partitions) AS BIGINT) AS partitions,
       CAST(sum(object_bytes) AS BIGINT) AS object_bytes
FROM items GROUP BY owner
"""

RETENTION_BACKTEST_SQL = f"""
WITH {PARSED_LINES_CTE}, {COMPLETE_CTE}, good AS (
  SELECT r.r, s.*, row_number() OVER (PARTITION BY r.r, path ORDER BY line_no DESC) AS back
  FROM scanned s JOIN ranked r ON r.dump_file = s.dump_file WHERE s.status = 'ok'
), old AS (
  SELECT * FROM good WHERE r = 2 AND back = 1 AND replication > 0
    AND least(accesstime, modificationtime) >= TIMESTAMP '1970-01-02'
    AND position('/.Trash/' IN path || '/') = 0 AND NOT suffix(path, '.jar') AND NOT suffix(path, '.xml')
), judged AS (
  SELECT old.path, old.filesize, greatest(old.accesstime, old.modificationtime) AS used,
         coalesce(new.accesstime > old.accesstime OR new.modificationtime > old.modificationtime, false) AS needed
  FROM old LEFT JOIN (SELECT * FROM good WHERE r = 1 AND back = 1) new ON new.path = old.path
), periods AS (SELECT unnest([3, 7, 14, 30, 90]) AS expire_days)
SELECT expire_days, count(path) AS planned_files, CAST(coalesce(sum(filesize), 0) AS BIGINT) AS planned_bytes,
       count(path) FILTER (WHERE needed) AS needed_files,
       CAST(coalesce(sum(filesize) FILTER (WHERE needed), 0) AS BIGINT) AS needed_bytes,
       CASE WHEN count(path) > 0 THEN count(path) FILTER (WHERE needed) / count(path) END AS needed_share
FROM periods LEFT JOIN judged ON used < TIMESTAMP '2026-11-30' - to_days(expire_days)
GROUP BY expire_days
"""

SPACE_TARGET_PLAN_SQL = f"""
WITH f AS (
  SELECT path, max(accesstime) AS accesstime, CAST(max(coalesce(filesize * replication, 0)) AS BIGINT) AS space, bool_and({eligible()}) AS ok
  FROM fsimage WHERE replication > 0 GROUP BY path
), r AS (
  SELECT path, accesstime, space, sum(space) OVER (ORDER BY accesstime RANGE UNBOUNDED PRECEDING) AS freed,
         sum(space) OVER (PARTITION BY accesstime) AS together
  FROM f WHERE ok
)
SELECT path, accesstime, space, CAST(freed AS BIGINT) AS freed FROM r
WHERE ((SELECT sum(space) FROM f) - freed + together) * 100 > (SELECT sum(space) FROM f) * 80
"""

UNMANAGED_CLEANUP_PLAN_SQL = f"""
WITH {TABLES_CTE}, locations AS (
  SELECT location FROM tc
  UNION ALL
  SELECT coalesce(s.location, regexp_replace(tc.location, '/+$', '') || '/' || p.part_name)
  FROM hms_partitions p JOIN tc ON tc.tbl_id = p.tbl_id LEFT JOIN hms_sds s ON s.sd_id = p.sd_id
), claims AS (
  SELECT DISTINCT rtrim(regexp_replace(regexp_replace(location, '^[^/]*://[^/]*', ''), '/+', '/', 'g'), '/') AS path
  FROM locations WHERE location IS NOT NULL
), f AS (
  SELECT path, max(coalesce(filesize, 0)) AS bytes, max(accesstime) AS accesstime, bool_and({eligible()}) AS ok
  FROM fsimage WHERE replication > 0 OR (replication IS NULL AND path <> 'Path') GROUP BY path
), beneath AS (
  SELECT array_to_string(string_split(path, '/')[1:i], '/') AS dir, path
  FROM (SELECT path, unnest(range(1, len(string_split(path, '/')) + 1)) AS i FROM f)
), planned AS (
  SELECT *, ok AND path NOT IN (SELECT b.path FROM beneath b JOIN claims c ON c.path = b.dir) AS goes FROM f
), fixed AS (
  SELECT path FROM claims
  UNION
  SELECT path FROM fsimage WHERE replication = 0 AND (nsquota > 0 OR dsquota > 0 OR position('/.Trash/' IN path || '/') > 0)
), above_fixed AS (
  SELECT DISTINCT array_to_string(string_split(path, '/')[1:i], '/') AS dir
  FROM (SELECT path, unnest(range(1, len(string_split(path, '/')) + 1)) AS i FROM fixed)
), whole AS (
  SELECT b.dir, count(*) AS file_count, sum(p.bytes) AS bytes, max(p.accesstime) AS last_access
  FROM beneath b JOIN planned p ON p.path = b.path
  WHERE b.dir <> '' AND b.dir <> b.path AND b.dir NOT IN (SELECT dir FROM above_fixed)
  GROUP BY b.dir HAVING bool_and(p.goes)
), inside AS (
  SELECT DISTINCT b.path FROM beneath b JOIN whole w ON w.dir = b.dir WHERE b.dir <> b.path
)
SELECT 'directory' AS kind, dir AS path, file_count, CAST(bytes AS BIGINT) AS bytes, last_access FROM whole
WHERE regexp_extract(dir, '^(.*)/[^/]*$', 1) NOT IN (SELECT dir FROM whole)
UNION ALL
SELECT 'file', path, 1, CAST(bytes AS BIGINT), accesstime FROM planned WHERE goes AND path NOT IN (SELECT path FROM inside)
"""
