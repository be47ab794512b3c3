"""Cleaning up what no catalog table owns, in as few moves as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.paths import TRASH_SEGMENT, explode_prefixes, has_segment, parent_dir, split_location
from lethe.functions.times import format_utc, known_time
from lethe.operators.catalog import partition_rows, table_rows
from lethe.operators.directories import HEADER_PATH, rollup_to_ancestors
from lethe.policy import RetentionPolicy
from lethe.session import materialize
from lethe.sources.tables import Catalog


def claimed_paths(catalog: Catalog) -> DataFrame:
    """Distinct normalised paths (``path``) of all table and partition locations.

    Scheme and authority are dropped: a table may name this cluster in a way
    that can't be told from here, and what it owns must never be moved.
    """
    locations = table_rows(catalog).select("location").unionByName(
        partition_rows(catalog, "left").select(F.col("part_location").alias("location"))
    )
    path = split_location("location")[2]
    return locations.where(F.col("location").isNotNull()).select(F.when(path == "", "/").otherwise(path).alias("path")).distinct()


def unmanaged_cleanup_plan(inventory: DataFrame, catalog: Catalog, policy: RetentionPolicy) -> DataFrame:
    """The fewest moves that trash every eligible file outside catalog tables.

    A directory moves whole if all files beneath it are planned and neither a
    catalog location, a quota nor a trash folder is at or beneath it; the
    topmost such directories are listed, then the planned files that lie in
    none of them. Rows of one path are one file, eligible only if each row
    is; damaged rows are files that stay. Output: kind ('directory' or
    'file'), path, file_count, bytes and last_access.
    """
    rep = F.col("replication")
    files = inventory.where((rep > 0) | (rep.isNull() & (F.col("path") != HEADER_PATH))).groupBy("path").agg(
        F.max(F.coalesce("filesize", F.lit(0))).alias("bytes"),
        F.max(known_time("accesstime")).alias("last_access"),
        F.bool_and(policy.eligible_flag()).alias("eligible"),
    ).withColumn("dir", parent_dir("path"))
    by_dir = materialize(
        files.groupBy("dir").agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("bytes").alias("bytes"),
            F.sum((~F.col("eligible")).cast("bigint")).alias("blocked"),
            F.max("last_access").alias("last_access"),
        )
    )
    claimed = materialize(claimed_paths(catalog))
    owned = explode_prefixes(by_dir.select("dir"), "dir", "path", root="/").join(claimed, "path", "left_semi").select("dir").distinct()
    fixed = inventory.where(
        (rep == 0) & ((F.col("nsquota") > 0) | (F.col("dsquota") > 0) | has_segment("path", TRASH_SEGMENT))
    ).select(F.col("path").alias("dir"))
    # Whatever must stay where it is counts as one more file that isn't planned.
    stays = owned.unionByName(claimed.select(F.col("path").alias("dir"))).unionByName(fixed).distinct()
    rows = by_dir.unionByName(stays.withColumn("blocked", F.lit(1).cast("bigint")), allowMissingColumns=True)
    rolled = rollup_to_ancestors(rows, ["file_count", "bytes", "blocked"], ["last_access"])
    whole = materialize(rolled.where((F.col("blocked") == 0) & (F.col("file_count") > 0)))
    # Every directory with files beneath a whole one is whole too, so looking at the parent is enough.
    top = whole.withColumn("parent", parent_dir("dir")).join(whole.select(F.col("dir").alias("parent")), "parent", "left_anti")
    single = (
        files.where("eligible").join(whole.select("dir"), "dir", "left_anti").join(owned, "dir", "left_anti").join(claimed, "path", "left_anti")
    )
    output = lambda kind, path, count: (
        F.lit(kind).alias("kind"),
        F.col(path).alias("path"),
        count.cast("bigint").alias("file_count"),
        F.col("bytes").cast("bigint").alias("bytes"),
        format_utc("last_access").alias("last_access"),
    )
    return top.select(*output("directory", "dir", F.col("file_count"))).unionByName(single.select(*output("file", "path", F.lit(1))))
