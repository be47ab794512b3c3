"""Testing retention periods on past inventories.

A plan made from an older dump is held against the newer one: files that were
read or written in between would have been missed, had they been trashed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.times import KNOWN_TIME_FLOOR
from lethe.policy import RetentionPolicy
from lethe.sources.inventory import complete_dumps, parse_dump_lines

PERIODS = (3, 7, 14, 30, 90)


def retention_backtest(dumps: DataFrame, policy: RetentionPolicy, periods: Iterable[int] = PERIODS) -> DataFrame:
    """What each retention period would have trashed by the second newest dump, and what of it was needed.

    ``policy`` gives the planning time and the protections; its own period is
    not used. A planned file was needed when the newest dump has its path with
    a later access or modification time. Within a dump, the last good line of a
    path counts. Every period has a row, also when nothing was planned or fewer
    than two complete dumps exist; the share is NULL then.

    Only the lines of the two dumps are parsed, each path meets its other line
    in one aggregate, and all periods are counted in one pass.
    """
    named = [r["dump_file"] for r in complete_dumps(dumps).orderBy(F.desc("image_no")).limit(2).collect()]
    newer, older = (named + [None, None])[:2]
    lines = parse_dump_lines(dumps.where(F.col("dump_file").isin(named))).where(F.col("status") == "ok")

    def last_line(name: str | None, prefix: str, *columns: str):
        # Column by column: aggregates of numbers and times are hashed, those of structs sort all lines.
        line_no = F.when(F.col("dump_file") == F.lit(name), F.col("line_no"))
        return [F.max_by(c, line_no).alias(f"{prefix}_{c}") for c in columns]

    paths = lines.groupBy("path").agg(
        *last_line(older, "old", "replication", "accesstime", "modificationtime", "filesize"),
        *last_line(newer, "new", "accesstime", "modificationtime"),
    )
    known = (F.col("old_accesstime") >= F.lit(KNOWN_TIME_FLOOR)) & (F.col("old_modificationtime") >= F.lit(KNOWN_TIME_FLOOR))
    later = (F.col("new_accesstime") > F.col("old_accesstime")) | (F.col("new_modificationtime") > F.col("old_modificationtime"))
    files = paths.where((F.col("old_replication") > 0) & known & policy.targeted() & ~policy.protected()).select(
        F.greatest("old_accesstime", "old_modificationtime").alias("last_use"),
        F.coalesce("old_filesize", F.lit(0)).alias("bytes"),
        F.coalesce(later, F.lit(False)).alias("needed"),
    )

    counts, rows = [], []
    for days in periods:
        planned = F.col("last_use") < F.lit(policy.as_of - timedelta(days=days))
        needed = planned & F.col("needed")
        counts += [
            F.count_if(planned).alias(f"planned_files_{days}"),
            F.sum(F.when(planned, F.col("bytes"))).alias(f"planned_bytes_{days}"),
            F.count_if(needed).alias(f"needed_files_{days}"),
            F.sum(F.when(needed, F.col("bytes"))).alias(f"needed_bytes_{days}"),
        ]
        totals = [F.coalesce(f"{c}_{days}", F.lit(0)).cast("bigint").alias(c) for c in ("planned_files", "planned_bytes", "needed_files", "needed_bytes")]
        rows.append(F.struct(F.lit(days).alias("expire_days"), *totals))
    report = files.agg(*counts).select(F.inline(F.array(*rows)))
    return report.withColumn("needed_share", F.try_divide("needed_files", "planned_files"))
