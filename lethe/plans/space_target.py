"""Freeing just enough space: the files nobody has read for longest go first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.functions.times import format_utc, known_time, utc_date
from lethe.policy import RetentionPolicy
from lethe.session import materialize


def space_target_plan(inventory: DataFrame, policy: RetentionPolicy, target_percent: int = 80) -> DataFrame:
    """The coldest eligible files whose removal brings storage down to its target.

    Storage counts as full now, so the files left may use ``target_percent``
    of the space of all files. Files read in the same minute go together, and
    all eligible files go where they don't suffice. Rows of one path are one
    file: the largest and latest row counts, and each must be eligible.
    Output: path, accesstime, space (with all replicas) and freed, the space
    free once this file and all that were read as early or earlier are gone.

    Running totals are taken over minutes, day by day, never over files.
    """
    files = inventory.where(F.col("replication") > 0).groupBy("path").agg(
        F.max(F.coalesce(F.col("filesize") * F.col("replication"), F.lit(0))).alias("space"),
        F.max(known_time("accesstime")).alias("last_access"),
        F.bool_and(policy.eligible_flag()).alias("eligible"),
    )
    # At most two rows for each minute that any file was last read in.
    minutes = materialize(
        files.groupBy("last_access", "eligible").agg(F.sum("space").alias("space")).withColumn("day", utc_date("last_access"))
    )
    days = minutes.groupBy("day").agg(F.sum("space").alias("used"), F.sum(F.when(F.col("eligible"), F.col("space"))).alias("due"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    every_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.select(
        "day", F.coalesce(F.sum("due").over(earlier_days), F.lit(0)).alias("before"), F.sum("used").over(every_day).alias("total")
    )
    this_day = Window.partitionBy("day").orderBy("last_access")
    due = minutes.where("eligible").join(days, "day").withColumn("freed", F.col("before") + F.sum("space").over(this_day))
    left_before = (F.col("total") - F.col("freed") + F.col("space")).cast("decimal(38,0)")
    taken = due.where(left_before * 100 > F.col("total").cast("decimal(38,0)") * target_percent)
    return files.where("eligible").join(taken.select("last_access", "freed"), "last_access").select(
        "path", format_utc("last_access").alias("accesstime"), F.col("space").cast("bigint").alias("space"), F.col("freed").cast("bigint").alias("freed")
    )
