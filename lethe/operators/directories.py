"""Directory-level facts rolled up from the file rows of an inventory.

Roll-ups to every ancestor are done in two aggregation steps: files are
first aggregated by their parent directory (a partial, map-side combined
hash aggregate, so a directory holding a third of all files costs no more
than a small one), and only the far smaller set of parent directories is
exploded into its ancestors and aggregated again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.functions.paths import TRASH_SEGMENT, explode_prefixes, has_segment, parent_dir

from lethe.functions.times import format_utc, is_known_text, known_time, utc_date
from lethe.policy import RetentionPolicy

HEADER_PATH = "Path"


def file_rows(inventory: DataFrame) -> DataFrame:
    """Distinct rows with replication > 0."""
    return inventory.where(F.col("replication") > 0).dropDuplicates()


# What roll-ups need to know of a file.
FILE_IDENTITY = ("path", "replication", "modificationtime", "accesstime", "filesize")


def file_identities(inventory: DataFrame, condition) -> DataFrame:
    """Distinct file identities of the rows meeting ``condition``.

    Rows are repeats only when they agree in every column.
    """
    return inventory.where(condition).dropDuplicates().select(*FILE_IDENTITY)


def _counted_as_files(inventory: DataFrame) -> DataFrame:
    """Rows that count as files for expiry: replication > 0, or damaged rows (NULL
    replication) other than the dump's header line. Damaged rows are never eligible."""
    rep = F.col("replication")
    return file_identities(inventory, (rep > 0) | (rep.isNull() & (F.col("path") != HEADER_PATH)))


def rollup_to_ancestors(
    by_dir: DataFrame, sums: list[str], maxes: list[str], include_root: bool = False, among: DataFrame | None = None
) -> DataFrame:
    """Re-aggregate per-directory partial results onto every ancestor directory.

    ``by_dir`` has one row per directory ``dir`` holding files directly; the
    result has one row per directory (``dir``) with ``sums`` summed and
    ``maxes`` maximised over everything beneath it at any depth. The root is
    left out unless ``include_root`` adds it as '/'. With ``among``, a table
    of directories ``dir``, only those are rolled up: all others are dropped
    before the second aggregation.
    """
    root = "/" if include_root else None
    exploded = explode_prefixes(by_dir.select("dir", *sums, *maxes), "dir", "anc", root=root).drop("dir")
    if among is not None:
        exploded = exploded.join(among.select(F.col("dir").alias("anc")), "anc", "left_semi")
    aggs = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in maxes]
    return exploded.groupBy(F.col("anc").alias("dir")).agg(*aggs)


def expired_directories(inventory: DataFrame, policy: RetentionPolicy, among: DataFrame | None = None) -> DataFrame:
    """Directories whose every file, at any depth, is eligible for cleanup.

    Damaged rows and protected, fresh or unknown-time files block every
    ancestor; directory rows neither block nor count. Output: dir,
    hdfs_abs_path (the root URI + dir), file_count, bytes and last_access,
    the greatest access time text beneath. With ``among``, a table of
    directories ``dir``, only those are judged.
    """
    # Every file beneath an expired directory has a known access time, so the
    # newest read is aggregated as a timestamp (a hash aggregate, unlike a
    # maximum over text) and rendered back to the dump's text form at the end.
    files = _counted_as_files(inventory).select(
        parent_dir("path").alias("dir"),
        F.col("filesize"),
        known_time("accesstime").alias("last_access"),
        policy.eligible_flag().alias("eligible"),
    )
    by_dir = files.groupBy("dir").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("filesize").alias("bytes"),
        F.sum(F.when(F.col("eligible"), 0).otherwise(1)).alias("blocked"),
        F.max("last_access").alias("last_access"),
    )
    rolled = rollup_to_ancestors(by_dir, ["file_count", "bytes", "blocked"], ["last_access"], among=among)
    return rolled.where((F.col("blocked") == 0) & (F.col("file_count") > 0)).select(
        "dir",
        F.concat(F.lit(policy.root_uri.rstrip("/")), F.col("dir")).alias("hdfs_abs_path"),
        F.col("file_count").cast("bigint").alias("file_count"),
        F.col("bytes").cast("bigint").alias("bytes"),
        format_utc("last_access").alias("last_access"),
    )


def expired_directories_by_policy(inventory: DataFrame, policies: dict[str, RetentionPolicy]) -> DataFrame:
    """The directories of :func:`expired_directories` under each of several named policies.

    All policies share one scan and one roll-up, which carries a count of
    blocking files for each of them. Output: policy, dir, file_count, bytes
    and last_access.
    """
    blocked = [f"blocked_{i}" for i in range(len(policies))]
    files = _counted_as_files(inventory).select(
        parent_dir("path").alias("dir"),
        "filesize",
        known_time("accesstime").alias("last_access"),
        *[(~p.eligible_flag()).cast("int").alias(b) for b, p in zip(blocked, policies.values(), strict=True)],
    )
    by_dir = files.groupBy("dir").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("filesize").alias("bytes"),
        F.max("last_access").alias("last_access"),
        *[F.sum(b).alias(b) for b in blocked],
    )
    rolled = rollup_to_ancestors(by_dir, ["file_count", "bytes", *blocked], ["last_access"])
    expired = F.array_compact(F.array(*[F.when(F.col(b) == 0, F.lit(name)) for b, name in zip(blocked, policies, strict=True)]))
    return rolled.select(
        F.explode(expired).alias("policy"),
        "dir",
        F.col("file_count").cast("bigint").alias("file_count"),
        F.col("bytes").cast("bigint").alias("bytes"),
        format_utc("last_access").alias("last_access"),
    )


def directory_size_rollup(inventory: DataFrame) -> DataFrame:
    """Files, bytes, replicated bytes, newest known read and newest write beneath every directory.

    '/' is included and holds every file.
    """
    files = file_identities(inventory, F.col("replication") > 0).select(
        parent_dir("path").alias("dir"),
        "filesize",
        (F.col("filesize") * F.col("replication")).alias("replicated"),
        F.when(is_known_text("accesstime"), F.col("accesstime")).alias("last_access"),
        F.col("modificationtime").alias("last_modified"),
    )
    by_dir = files.groupBy("dir").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("filesize").alias("bytes"),
        F.sum("replicated").alias("replicated_bytes"),
        F.max("last_access").alias("last_access"),
        F.max("last_modified").alias("last_modified"),
    )
    rolled = rollup_to_ancestors(
        by_dir, ["file_count", "bytes", "replicated_bytes"], ["last_access", "last_modified"], include_root=True
    )
    return rolled.select(
        "dir",
        F.col("file_count").cast("bigint").alias("file_count"),
        F.col("bytes").cast("bigint").alias("bytes"),
        F.col("replicated_bytes").cast("bigint").alias("replicated_bytes"),
        "last_access",
        "last_modified",
    )


def latest_file_per_dir(inventory: DataFrame) -> DataFrame:
    """For each directory, the most recently read file directly inside it.

    Ties go to the smallest path. The choice is a ``min`` over a
    (negated time, path) struct: one aggregate with map-side combining, so a
    huge directory is never sorted in one task.
    """
    files = inventory.where(F.col("replication") > 0).select(
        parent_dir("path").alias("dir"), "path", "accesstime", known_time("accesstime").alias("ts")
    ).where(F.col("ts").isNotNull())
    key = F.struct((F.lit(0) - F.unix_micros("ts")).alias("neg_ts"), "path", "accesstime")
    return files.groupBy("dir").agg(F.min(key).alias("w")).select(
        "dir", F.col("w.path").alias("path"), F.col("w.accesstime").alias("accesstime")
    )


def top_directories_by_files(inventory: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` directories holding the most files directly inside them.

    Ties break by directory ascending. The per-directory counts are a hash
    aggregate; only the global top ``k`` is taken (a bounded sort).
    """
    counts = file_rows(inventory).groupBy(parent_dir("path").alias("dir")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("filesize").alias("bytes")
    )
    top = counts.orderBy(F.desc("files"), F.asc("dir")).limit(k)
    w = Window.orderBy(F.desc("files"), F.asc("dir"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "dir",
        F.col("files").cast("bigint").alias("files"),
        F.col("bytes").cast("bigint").alias("bytes"),
    )


def small_files_report(inventory: DataFrame, small_bytes: int = 1048576, min_small_files: int = 100) -> DataFrame:
    """Directories with at least ``min_small_files`` files under ``small_bytes`` directly inside."""
    small = F.col("filesize") < small_bytes
    counts = file_rows(inventory).groupBy(parent_dir("path").alias("dir")).agg(
        F.count(F.when(small, 1)).alias("small_files"),
        F.sum(F.when(small, F.col("filesize"))).alias("small_bytes"),
        F.count(F.lit(1)).alias("total_files"),
    )
    return counts.where(F.col("small_files") >= min_small_files).select(
        "dir",
        F.col("small_files").cast("bigint").alias("small_files"),
        F.coalesce(F.col("small_bytes"), F.lit(0)).cast("bigint").alias("small_bytes"),
        F.col("total_files").cast("bigint").alias("total_files"),
    )


def quota_usage(inventory: DataFrame) -> DataFrame:
    """Directories with a name or space quota against their use, flagging those over it.

    names_used counts the directory itself and every row beneath it;
    space_used sums filesize * replication over files beneath.
    """
    rows = inventory.dropDuplicates()
    quota_dirs = rows.where((F.col("replication") == 0) & ((F.col("nsquota") > 0) | (F.col("dsquota") > 0))).select(
        F.col("path").alias("dir"), "nsquota", "dsquota"
    ).dropDuplicates(["dir"])
    entries = rows.where(F.col("path") != "/").select(
        parent_dir("path").alias("dir"),
        F.when(F.col("replication") > 0, F.col("filesize") * F.col("replication")).alias("space"),
    )
    by_dir = entries.groupBy("dir").agg(F.count(F.lit(1)).alias("names"), F.sum("space").alias("space"))
    rolled = rollup_to_ancestors(by_dir, ["names", "space"], [], include_root=True)
    # Only ancestors that carry a quota matter: keep the join small by semi-filtering first.
    used = rolled.join(quota_dirs.select("dir"), "dir", "left_semi")
    out = quota_dirs.join(used, "dir", "left").select(
        "dir",
        "nsquota",
        "dsquota",
        (F.coalesce(F.col("names"), F.lit(0)) + 1).cast("bigint").alias("names_used"),
        F.coalesce(F.col("space"), F.lit(0)).cast("bigint").alias("space_used"),
    )
    return out.withColumns(
        {
            "over_names": F.coalesce((F.col("nsquota") > 0) & (F.col("names_used") > F.col("nsquota")), F.lit(False)),
            "over_space": F.coalesce((F.col("dsquota") > 0) & (F.col("space_used") > F.col("dsquota")), F.lit(False)),
        }
    )


def empty_directory_prune(inventory: DataFrame, file_plan: DataFrame) -> DataFrame:
    """Directories left with nothing beneath them once the planned files are gone.

    Equivalent to repeated pruning of empty leaves: a directory is removed
    when it is allowed (not '/', not in trash, no quota) and nothing kept
    lies beneath it: no remaining file and no kept directory. A kept
    directory is one not allowed, or holding a remaining file beneath.
    """
    rep = F.col("replication")
    rows = inventory.dropDuplicates()
    planned = file_plan.select("path").distinct()
    remaining = (
        rows.where((rep > 0) | (rep.isNull() & (F.col("path") != HEADER_PATH)))
        .select("path")
        .distinct()
        .join(planned, "path", "left_anti")
    )
    dirs = rows.where(rep == 0).select(
        F.col("path").alias("dir"),
        (
            (F.col("path") != "/")
            & ~has_segment("path", TRASH_SEGMENT)
            & ~(F.coalesce(F.col("nsquota"), F.lit(0)) > 0)
            & ~(F.coalesce(F.col("dsquota"), F.lit(0)) > 0)
        ).alias("allowed"),
    ).groupBy("dir").agg(F.min(F.col("allowed").cast("int")).alias("allowed"))
    # Blockers: every ancestor of a remaining file, and every proper ancestor of a
    # directory that is not allowed (such a directory stays and so do its parents).
    file_blocks = explode_prefixes(remaining.select(parent_dir("path").alias("d")).distinct(), "d", "dir").select("dir")
    kept_dirs = dirs.where(F.col("allowed") == 0).select(parent_dir("dir").alias("dir"))
    dir_blocks = explode_prefixes(kept_dirs.select(F.col("dir").alias("d")), "d", "dir").select("dir")
    blocked = file_blocks.unionByName(dir_blocks).distinct()
    removed = dirs.where(F.col("allowed") == 1).join(blocked, "dir", "left_anti")
    return removed.select("dir", F.size(F.filter(F.split("dir", "/"), lambda s: s != "")).cast("int").alias("depth"))


def directory_expiry_forecast(inventory: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """When each directory would expire if nothing beneath it were read or written again.

    A directory's newest use is the latest access or modification time of
    any file beneath it; it expires on the first day after that use plus the
    retention period. ``blocked`` marks directories that can never expire
    under the policy because a protected, untargeted, unknown-time or damaged
    file lies beneath them (``expires_on`` is then NULL).
    """
    acc, mod = known_time("accesstime"), known_time("modificationtime")
    always_old = policy.with_options(as_of=datetime(9999, 1, 1, tzinfo=timezone.utc))
    files = _counted_as_files(inventory).select(
        parent_dir("path").alias("dir"),
        "filesize",
        F.greatest(acc, mod).alias("last_use"),
        (~always_old.eligible_flag()).cast("int").alias("blocked"),
    )
    by_dir = files.groupBy("dir").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("filesize").alias("bytes"),
        F.max("last_use").alias("last_use"),
        F.sum("blocked").alias("blocked"),
    )
    rolled = rollup_to_ancestors(by_dir, ["file_count", "bytes", "blocked"], ["last_use"])
    day = F.date_add(utc_date(F.col("last_use")), policy.expire_days + 1)
    return rolled.select(
        "dir",
        F.col("file_count").cast("bigint").alias("file_count"),
        F.col("bytes").cast("bigint").alias("bytes"),
        format_utc("last_use").alias("last_use"),
        F.when(F.col("blocked") == 0, day).alias("expires_on"),
        (F.col("blocked") > 0).alias("blocked"),
    )
