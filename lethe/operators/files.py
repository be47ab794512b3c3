"""File-level selection: which inventory rows a cleanup would move to trash.

Both plans are a single filter over the inventory scan: no shuffle apart
from the final duplicate removal, and the prefix, suffix and time bounds
reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.paths import base_name
from lethe.policy import RetentionPolicy

FILE_PLAN_COLUMNS = ("path", "filesize", "modificationtime", "accesstime", "username")


def file_cleanup_plan(inventory: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Every file nobody has read or written since the cutoff that no protection covers.

    A file is a row with replication > 0. Both its access and modification
    times must be known and strictly before the cutoff; it must lie under a
    target (when targets are given), under no avoid path and outside any
    ``.Trash`` folder; and neither its path suffix nor its base-name prefix
    may be protected. Duplicate rows are removed; times stay as input text.
    """
    return inventory.where(policy.eligible()).select(*FILE_PLAN_COLUMNS).dropDuplicates()


def file_cleanup_plan_literal(inventory: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """The legacy file selection rules, kept for read-only comparison.

    It compares access time as text against the cutoff text (so a never
    recorded time counts as old), ignores modification time, and matches
    targets and avoid paths as raw string prefixes. Never apply this plan.
    """
    p = F.col("path")
    cond = (F.col("replication") > 0) & (F.col("accesstime") < F.lit(policy.cutoff_text))
    if policy.target_paths:
        any_target = F.lit(False)
        for t in policy.target_paths:
            any_target = any_target | p.startswith(t)
        cond = cond & any_target
    for a in policy.avoid_paths:
        cond = cond & ~p.startswith(a)
    for s in policy.avoid_suffixes:
        cond = cond & ~p.endswith(s)
    for pre in policy.avoid_prefixes:
        cond = cond & ~base_name(p).startswith(pre)
    return inventory.where(F.coalesce(cond, F.lit(False))).select("path", "filesize", "accesstime").dropDuplicates()
