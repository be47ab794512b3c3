"""Cleanup plans for tables and partitions, and their comparisons.

A table or partition is planned when its whole location is an expired
directory (every file beneath it eligible) and no other catalog object
shares, contains or lies inside that location. Plans are plain DataFrames:
nothing changes until a plan is handed to an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.partitions import partition_clause, partition_pairs, qualified_name, quoted_table
from lethe.functions.paths import cluster_path, explode_prefixes, outside_all, parent_dir
from lethe.functions.times import is_known_text, known_time
from lethe.operators.catalog import VIEW_TYPE, conventional_location, storage_locations, table_rows
from lethe.operators.directories import expired_directories, file_identities, rollup_to_ancestors
from lethe.operators.files import file_cleanup_plan, file_cleanup_plan_literal
from lethe.policy import RetentionPolicy
from lethe.session import materialize
from lethe.sources.tables import Catalog

TABLE_PLAN_COLUMNS = ("dbname", "tbl_name", "location", "file_count", "bytes", "last_access")
PARTITION_PLAN_COLUMNS = ("dbname", "tbl_name", "part_name", "part_location", "file_count", "bytes", "last_access")


def _partition_locations(catalog: Catalog) -> DataFrame:
    """Partitions with table and database names and the location their data uses.

    The location is the partition's own storage location, or the table
    location without trailing '/' + '/' + part_name when it has none.
    """
    p = catalog.partitions.select("part_id", "tbl_id", F.col("sd_id").alias("part_sd_id"), "part_name")
    t = table_rows(catalog).select("tbl_id", "dbname", "tbl_name", F.col("location").alias("table_location"))
    own = storage_locations(catalog).select(F.col("sd_id").alias("part_sd_id"), F.col("location").alias("own_location"))
    rows = p.join(t, "tbl_id").join(own, "part_sd_id", "left")
    return rows.withColumn(
        "part_location",
        F.coalesce(F.col("own_location"), conventional_location(F.col("table_location"), F.col("part_name"))),
    )


def _objects(catalog: Catalog, root_uri: str) -> DataFrame:
    """Every table and partition location on this cluster: (kind, id, tbl_id, path)."""
    tables = catalog.tbls.select("tbl_id", "sd_id").join(storage_locations(catalog), "sd_id").select(
        F.lit("table").alias("kind"), F.col("tbl_id").alias("id"), "tbl_id", cluster_path("location", root_uri).alias("path")
    )
    parts = _partition_locations(catalog).select(
        F.lit("partition").alias("kind"),
        F.col("part_id").alias("id"),
        "tbl_id",
        cluster_path("part_location", root_uri).alias("path"),
    )
    return tables.unionByName(parts).where(F.col("path").isNotNull())


def _excluded(policy: RetentionPolicy, exclusions: DataFrame | None, df: DataFrame) -> DataFrame:
    """Withhold rows of avoided databases and avoided tables (case-insensitive)."""
    cond = F.lit(True)
    if policy.avoid_databases:
        cond = cond & ~F.lower("dbname").isin(list(policy.avoid_databases))
    if policy.avoid_tables:
        cond = cond & ~F.lower(qualified_name("dbname", "tbl_name")).isin(list(policy.avoid_tables))
    out = df.where(cond)
    if exclusions is not None:
        names = exclusions.select(F.col("qualified_name").alias("_qn")).distinct()
        out = out.join(names, F.lower(qualified_name("dbname", "tbl_name")) == F.col("_qn"), "left_anti")
    return out


def _table_candidates(catalog: Catalog, root_uri: str, objs: DataFrame | None = None) -> DataFrame:
    """Unpartitioned tables (not views) whose location no other object overlaps.

    Overlap is decided on the catalog alone: another object at the same
    path, beneath it, or containing it. Every check is an equality join on
    exploded ancestor paths, so its cost grows with the catalog, not with
    the inventory.
    """
    objs = objs if objs is not None else materialize(_objects(catalog, root_uri))
    keyed = catalog.partition_keys.select("tbl_id").distinct()
    tables = (
        table_rows(catalog)
        .where(F.col("tbl_type") != VIEW_TYPE)
        .join(keyed, "tbl_id", "left_anti")
        .withColumn("path", cluster_path("location", root_uri))
        .where(F.col("path").isNotNull())
    )
    shared = objs.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("path")
    holds_other = explode_prefixes(objs.select("path"), "path", "anc", include_self=False, root="").select(
        F.col("anc").alias("path")
    ).distinct()
    return (
        outside_all(tables, "path", objs, root="")
        .join(shared, "path", "left_anti")
        .join(holds_other, "path", "left_anti")
        .select(
            F.lit("table").alias("kind"),
            "dbname",
            "tbl_name",
            F.lit(None).cast("string").alias("part_name"),
            "location",
            "path",
        )
    )


def _partition_candidates(catalog: Catalog, root_uri: str, objs: DataFrame | None = None) -> DataFrame:
    """Partitions whose location no other object shares and that lie beneath no
    table location other than their own table's."""
    objs = objs if objs is not None else materialize(_objects(catalog, root_uri))
    parts = _partition_locations(catalog).withColumn("path", cluster_path("part_location", root_uri)).where(
        F.col("path").isNotNull()
    )
    shared = objs.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("path")
    table_paths = objs.where(F.col("kind") == "table").select(F.col("tbl_id").alias("owner"), F.col("path").alias("anc"))
    inside_other = (
        explode_prefixes(parts.select("part_id", "tbl_id", "path"), "path", "anc", include_self=False)
        .join(table_paths, "anc")
        .where(F.col("owner") != F.col("tbl_id"))
        .select("part_id")
        .distinct()
    )
    # All partitions lie beneath the root, so tables there are asked for once instead of by a join on its name.
    at_root = table_paths.where(F.col("anc") == "").groupBy("anc").agg(F.min("owner").alias("least"), F.max("owner").alias("most"))
    root_above = F.when(F.col("path").startswith("/"), "") == F.col("anc")
    others = (F.col("least") != F.col("tbl_id")) | (F.col("most") != F.col("tbl_id"))
    return (
        parts.join(shared, "path", "left_anti")
        .join(inside_other, "part_id", "left_anti")
        .join(F.broadcast(at_root), root_above & others, "left_anti")
        .select(
            F.lit("partition").alias("kind"),
            "dbname",
            "tbl_name",
            "part_name",
            F.col("part_location").alias("location"),
            "path",
        )
    )


def cleanup_candidates(catalog: Catalog, root_uri: str) -> DataFrame:
    """Tables and partitions that may be planned once their location has expired.

    Columns: kind, dbname, tbl_name, part_name, location and path (on the cluster ``root_uri``).
    """
    objs = materialize(_objects(catalog, root_uri))
    return _table_candidates(catalog, root_uri, objs).unionByName(_partition_candidates(catalog, root_uri, objs))


def _expired_candidates(
    inventory: DataFrame, policy: RetentionPolicy, candidates: DataFrame, expired: DataFrame | None
) -> DataFrame:
    """Candidates whose path is an expired directory, with its figures.

    Unless the caller has ``expired`` already, only the candidates' own
    directories are rolled up.
    """
    if expired is None:
        candidates = materialize(candidates)
        expired = expired_directories(inventory, policy, among=candidates.select(F.col("path").alias("dir")))
    return candidates.join(expired.select(F.col("dir").alias("path"), "file_count", "bytes", "last_access"), "path")


def catalog_cleanup_plan(
    inventory: DataFrame,
    catalog: Catalog,
    policy: RetentionPolicy,
    exclusions: DataFrame | None = None,
    expired: DataFrame | None = None,
) -> DataFrame:
    """Planned tables and partitions together, from one join with the expired directories.

    Columns: kind, dbname, tbl_name, part_name, location, file_count, bytes,
    last_access. The directory roll-up over the inventory is computed once
    and joined once, whichever kinds the caller keeps afterwards.
    """
    planned = _expired_candidates(inventory, policy, cleanup_candidates(catalog, policy.root_uri), expired)
    return _excluded(policy, exclusions, planned).select(
        "kind", "dbname", "tbl_name", "part_name", "location", "file_count", "bytes", "last_access"
    )


def table_cleanup_plan(
    inventory: DataFrame,
    catalog: Catalog,
    policy: RetentionPolicy,
    exclusions: DataFrame | None = None,
    expired: DataFrame | None = None,
) -> DataFrame:
    """Unpartitioned, unexcluded tables whose whole location is an expired directory.

    Views and tables with any partition key are never planned. The location
    must lie on the policy's cluster. A table is withheld when another table
    or partition location equals, contains or lies beneath its own.
    """
    planned = _expired_candidates(inventory, policy, _table_candidates(catalog, policy.root_uri), expired)
    return _excluded(policy, exclusions, planned).select(*TABLE_PLAN_COLUMNS)


def partition_cleanup_plan(
    inventory: DataFrame,
    catalog: Catalog,
    policy: RetentionPolicy,
    exclusions: DataFrame | None = None,
    expired: DataFrame | None = None,
) -> DataFrame:
    """Unexcluded partitions whose own location is an expired directory.

    A partition is withheld when another partition or any table has the same
    location, or when it lies beneath the location of a table other than its
    own.
    """
    planned = _expired_candidates(inventory, policy, _partition_candidates(catalog, policy.root_uri), expired)
    return _excluded(policy, exclusions, planned).select(
        "dbname", "tbl_name", "part_name", F.col("location").alias("part_location"), "file_count", "bytes", "last_access"
    )


def combined_cleanup_plan(
    inventory: DataFrame,
    catalog: Catalog,
    policy: RetentionPolicy,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """File, table and partition plans in one shape for review.

    Columns: kind, dbname, tbl_name, part_name, location, last_access,
    file_count, bytes.
    """
    files = file_cleanup_plan(inventory, policy).select(
        F.lit("file").alias("kind"),
        F.lit(None).cast("string").alias("dbname"),
        F.lit(None).cast("string").alias("tbl_name"),
        F.lit(None).cast("string").alias("part_name"),
        F.col("path").alias("location"),
        F.col("accesstime").alias("last_access"),
        F.lit(1).cast("bigint").alias("file_count"),
        F.col("filesize").alias("bytes"),
    )
    objects = catalog_cleanup_plan(inventory, catalog, policy, exclusions).select(
        "kind", "dbname", "tbl_name", "part_name", "location", "last_access", "file_count", "bytes"
    )
    return files.unionByName(objects)


def cleanup_plan_with_exclusions(
    inventory: DataFrame, catalog: Catalog, policy: RetentionPolicy, exclusions: DataFrame
) -> DataFrame:
    """Table and partition plans after avoided databases and listed tables are withheld."""
    return catalog_cleanup_plan(inventory, catalog, policy, exclusions).select(
        "kind", "dbname", "tbl_name", "part_name", "location"
    )


def _literal_stale_dirs(inventory: DataFrame, policy: RetentionPolicy) -> DataFrame:
    stale = file_cleanup_plan_literal(inventory, policy)
    root = policy.root_uri.rstrip("/")
    return stale.select(F.concat(F.lit(root), parent_dir("path")).alias("abs_dir")).distinct()


def table_cleanup_plan_literal(inventory: DataFrame, catalog: Catalog, policy: RetentionPolicy) -> DataFrame:
    """The legacy table selection rules: a table whose location equals the
    directory of any literally stale file. For comparison only."""
    keyed = catalog.partition_keys.select("tbl_id").distinct()
    tables = table_rows(catalog).join(keyed, "tbl_id", "left_anti")
    dirs = _literal_stale_dirs(inventory, policy)
    return (
        tables.join(dirs, F.col("location") == F.col("abs_dir"), "left_semi")
        .select("dbname", "tbl_name", "location")
        .distinct()
    )


def partition_cleanup_plan_literal(inventory: DataFrame, catalog: Catalog, policy: RetentionPolicy) -> DataFrame:
    """The legacy partition selection rules, assuming each partition sits at
    table location + '/' + part_name. For comparison only."""
    p = catalog.partitions.select("tbl_id", "part_name")
    t = table_rows(catalog).select("tbl_id", "dbname", "tbl_name", "location")
    rows = p.join(t, "tbl_id").select(
        "dbname", "tbl_name", "part_name", F.concat(F.col("location"), F.lit("/"), F.col("part_name")).alias("part_location")
    )
    dirs = _literal_stale_dirs(inventory, policy)
    return rows.join(dirs, F.col("part_location") == F.col("abs_dir"), "left_semi").distinct()


def _diff(kind: str, literal: DataFrame, safe: DataFrame) -> DataFrame:
    lit_items = literal.select(F.col("item")).distinct().withColumn("in_literal", F.lit(True))
    safe_items = safe.select(F.col("item")).distinct().withColumn("in_safe", F.lit(True))
    both = lit_items.join(safe_items, "item", "full_outer").select(
        F.lit(kind).alias("kind"),
        "item",
        F.coalesce("in_literal", F.lit(False)).alias("in_literal"),
        F.coalesce("in_safe", F.lit(False)).alias("in_safe"),
    )
    return both.where(F.col("in_literal") != F.col("in_safe"))


def literal_vs_safe_diff(inventory: DataFrame, catalog: Catalog, policy: RetentionPolicy) -> DataFrame:
    """Items that exactly one of the literal and the safe selections holds."""
    planned = catalog_cleanup_plan(inventory, catalog, policy)
    files = _diff(
        "file",
        file_cleanup_plan_literal(inventory, policy).select(F.col("path").alias("item")),
        file_cleanup_plan(inventory, policy).select(F.col("path").alias("item")),
    )
    tname = qualified_name("dbname", "tbl_name")
    tables = _diff(
        "table",
        table_cleanup_plan_literal(inventory, catalog, policy).select(tname.alias("item")),
        planned.where(F.col("kind") == "table").select(tname.alias("item")),
    )
    pname = F.concat(tname, F.lit("/"), F.col("part_name"))
    parts = _diff(
        "partition",
        partition_cleanup_plan_literal(inventory, catalog, policy).select(pname.alias("item")),
        planned.where(F.col("kind") == "partition").select(pname.alias("item")),
    )
    return files.unionByName(tables).unionByName(parts)


def literal_plan_hazards(inventory: DataFrame, catalog: Catalog, policy: RetentionPolicy) -> DataFrame:
    """Fresh, protected and unknown-time files beneath each literally selected table or partition."""
    root = policy.root_uri.rstrip("/")
    items = (
        table_cleanup_plan_literal(inventory, catalog, policy)
        .select(F.lit("table").alias("kind"), qualified_name("dbname", "tbl_name").alias("item"), "location")
        .unionByName(
            partition_cleanup_plan_literal(inventory, catalog, policy).select(
                F.lit("partition").alias("kind"),
                F.concat(qualified_name("dbname", "tbl_name"), F.lit("/"), F.col("part_name")).alias("item"),
                F.col("part_location").alias("location"),
            )
        )
        .where(F.col("location").startswith(root))
        .select("kind", "item", F.substring("location", len(root) + 1, 1 << 30).alias("dir"))
    )
    cut = F.lit(policy.cutoff)
    acc = known_time("accesstime")
    mod = known_time("modificationtime")
    protected = F.lit(False)
    for s in policy.avoid_suffixes:
        protected = protected | F.col("path").endswith(s)
    files = file_identities(inventory, F.col("replication") > 0).select(
        parent_dir("path").alias("dir"),
        F.when(F.coalesce(acc >= cut, F.lit(False)) | F.coalesce(mod >= cut, F.lit(False)), 1).otherwise(0).alias("fresh_files"),
        F.when(protected, 1).otherwise(0).alias("protected_files"),
        F.when(~is_known_text("accesstime"), 1).otherwise(0).alias("unknown_files"),
    )
    counts = ["fresh_files", "protected_files", "unknown_files"]
    by_dir = files.groupBy("dir").agg(*[F.sum(c).alias(c) for c in counts])
    rolled = rollup_to_ancestors(by_dir, counts, [])
    out = items.join(rolled, "dir").select("kind", "item", *[F.col(c).cast("bigint").alias(c) for c in counts])
    return out.where((F.col("fresh_files") > 0) | (F.col("protected_files") > 0) | (F.col("unknown_files") > 0)).distinct()


def table_drop_statements(table_plan: DataFrame) -> DataFrame:
    """``DROP TABLE IF EXISTS `db`.`table``` for each planned table."""
    return table_plan.select(
        "dbname", "tbl_name", F.concat(F.lit("DROP TABLE IF EXISTS "), quoted_table("dbname", "tbl_name")).alias("statement")
    )


def partition_drop_statements(partition_plan: DataFrame) -> DataFrame:
    """``ALTER TABLE ... DROP IF EXISTS PARTITION (...)`` with decoded, escaped values."""
    clause = partition_clause(partition_pairs("part_name"))
    return partition_plan.select(
        "dbname",
        "tbl_name",
        "part_name",
        F.concat(
            F.lit("ALTER TABLE "), quoted_table("dbname", "tbl_name"), F.lit(" DROP IF EXISTS PARTITION ("), clause, F.lit(")")
        ).alias("statement"),
    )


def nested_target_reduction(plan: DataFrame, root_uri: str = "hdfs://cluster") -> DataFrame:
    """Drop plan items lying beneath another item, so no two actions touch one subtree.

    Files keep their path; tables and partitions use their normalised
    location on this cluster (others are dropped). Equal paths are all kept.
    """
    items = plan.select(
        "kind",
        F.when(F.col("kind") == "file", F.col("location")).otherwise(cluster_path("location", root_uri)).alias("path"),
    ).where(F.col("path").isNotNull()).distinct()
    return outside_all(items, "path", items, root="").select("kind", "path")


def reclaimable_space_by_database(catalog_plan: DataFrame) -> DataFrame:
    """Planned tables, partitions, files and bytes per database, from a catalog plan."""
    return catalog_plan.groupBy("dbname").agg(
        F.count(F.when(F.col("kind") == "table", 1)).cast("bigint").alias("tables"),
        F.count(F.when(F.col("kind") == "partition", 1)).cast("bigint").alias("partitions"),
        F.sum("file_count").cast("bigint").alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


__all__ = [
    "table_cleanup_plan",
    "partition_cleanup_plan",
    "combined_cleanup_plan",
    "catalog_cleanup_plan",
    "cleanup_plan_with_exclusions",
    "table_cleanup_plan_literal",
    "partition_cleanup_plan_literal",
    "literal_vs_safe_diff",
    "literal_plan_hazards",
    "table_drop_statements",
    "partition_drop_statements",
    "nested_target_reduction",
    "reclaimable_space_by_database",
    "owner_cleanup_notice",
]


def owner_cleanup_notice(inventory: DataFrame, catalog: Catalog, policy: RetentionPolicy) -> DataFrame:
    """What the next run would take from each owner, for notices sent before acting.

    Files count under their owner (``username``); planned tables and
    partitions count under the owner of the table (``hms_tbls.owner``).
    One row per owner with anything planned: owner, files, file_bytes,
    tables, partitions, object_bytes (bytes beneath the planned tables and
    partitions). Every count is a grouped aggregate; nothing is collected.
    """
    files = file_cleanup_plan(inventory, policy).select(
        F.col("username").alias("owner"),
        F.lit(1).alias("files"),
        F.col("filesize").alias("file_bytes"),
        F.lit(0).alias("tables"),
        F.lit(0).alias("partitions"),
        F.lit(0).cast("bigint").alias("object_bytes"),
    )
    owners = catalog.tbls.select("tbl_id", "db_id", "tbl_name", "owner").join(
        catalog.dbs.select("db_id", F.col("name").alias("dbname")), "db_id"
    )
    objects = catalog_cleanup_plan(inventory, catalog, policy).join(owners, ["dbname", "tbl_name"]).select(
        "owner",
        F.lit(0).alias("files"),
        F.lit(0).cast("bigint").alias("file_bytes"),
        F.when(F.col("kind") == "table", 1).otherwise(0).alias("tables"),
        F.when(F.col("kind") == "partition", 1).otherwise(0).alias("partitions"),
        F.col("bytes").alias("object_bytes"),
    )
    return files.unionByName(objects).groupBy("owner").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("files", "file_bytes", "tables", "partitions", "object_bytes")]
    )
