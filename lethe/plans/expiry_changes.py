"""Following expired directories from one inventory to the next.

What is known of every file and directory is stored after each inventory, in
buckets by path. A new inventory is compared with the stored files, and only
files that came, went, changed or aged past the cutoff alter the counts of the
directories above them. Older inventories are never read again.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.paths import explode_prefixes, parent_dir
from lethe.plans.recheck import text_inventory
from lethe.policy import RetentionPolicy
from lethe.session import finished_folders, materialize
from lethe.sources.buckets import bucketed_name, open_bucketed, write_bucketed
from lethe.sources.inventory import complete_dumps, dump_inventory

FILES = "path string, bytes bigint, blocks bigint"
DIRECTORIES = "dir string, file_count bigint, bytes bigint, blocked bigint"
CHANGES = "image_no bigint, dir string, change string, file_count bigint, bytes bigint"
COUNTS = ("file_count", "bytes", "blocked")


def _count_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What to add to the counts of each directory, at any depth above a file that differs."""
    value = lambda side, name: F.coalesce(f"{side}.{name}", F.lit(0))
    there = lambda side: F.col(f"{side}.blocks").isNotNull().cast("bigint")
    both = old.alias("old").join(new.alias("new"), "path", "full_outer")
    differing = both.select(
        parent_dir("path").alias("dir"),
        (there("new") - there("old")).alias("file_count"),
        (value("new", "bytes") - value("old", "bytes")).alias("bytes"),
        (value("new", "blocks") - value("old", "blocks")).alias("blocked"),
    ).where("file_count != 0 or bytes != 0 or blocked != 0")
    by_dir = differing.groupBy("dir").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return explode_prefixes(by_dir, "dir", "above").groupBy(F.col("above").alias("dir")).agg(*[F.sum(c).alias(c) for c in COUNTS])


def add_inventory(spark: SparkSession, inventory: DataFrame, policy: RetentionPolicy, image_no: int, state_dir: str, buckets: int | None = None) -> DataFrame:
    """Store the state after one more inventory and return which expired directories changed.

    ``inventory`` has one row per path, times as text; it is compared with the
    inventory added last. Columns: ``image_no``, ``dir``, ``change``,
    ``file_count`` and ``bytes``. ``change`` is 'expired', 'revived' (in use
    again), 'gone' (no file is left) or 'resized'; for the first inventory, all
    expired directories are 'expired'. Images are added in order; one that is
    already stored isn't worked out again. The first decides on the number of
    ``buckets``, by default that of shuffle partitions.
    """
    base = state_dir.rstrip("/")
    done = {int(name.split("-")[0]): name for name in reversed(finished_folders(spark, f"{base}/changes"))}
    if image_no in done:
        return spark.read.schema(CHANGES).parquet(f"{base}/changes/{done[image_no]}")
    if done and max(done) > image_no:
        raise ValueError(f"image {image_no} is older than image {max(done)}, which was added before")
    if done:
        last = done[max(done)]
        buckets = int(last.split("-")[-2])
        old_files, old_dirs = open_bucketed(spark, f"{base}/files/{last}", FILES, "path"), open_bucketed(spark, f"{base}/directories/{last}", DIRECTORIES, "dir")
    else:
        old_files, old_dirs = spark.createDataFrame([], FILES), spark.createDataFrame([], DIRECTORIES)
    name = bucketed_name(f"{image_no:020d}-{uuid.uuid4().hex}", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))

    files = inventory.where("replication > 0").select("path", F.col("filesize").alias("bytes"), (~policy.eligible_flag()).cast("bigint").alias("blocks"))
    files = write_bucketed(files, f"{base}/files/{name}", "path")
    more = materialize(_count_changes(old_files, files))
    both = old_dirs.alias("old").join(more.alias("more"), "dir", "full_outer")
    total = [(F.coalesce(f"old.{c}", F.lit(0)) + F.coalesce(f"more.{c}", F.lit(0))).cast("bigint").alias(c) for c in COUNTS]
    write_bucketed(both.select("dir", *total).where("file_count > 0"), f"{base}/directories/{name}", "dir")

    # Only directories above a file that differs can have changed.
    rows = more.alias("more").join(old_dirs.alias("old"), "dir", "left").select("dir", F.struct("old.*").alias("old"), *total)
    was = F.coalesce(F.col("old.blocked") == 0, F.lit(False))
    is_ = (F.col("file_count") > 0) & (F.col("blocked") == 0)
    resized = (F.col("file_count") != F.col("old.file_count")) | (F.col("bytes") != F.col("old.bytes"))
    change = F.when(was & (F.col("file_count") == 0), "gone").when(was & ~is_, "revived").when(was & resized, "resized").when(~was & is_, "expired")
    found = rows.select(F.lit(image_no).cast("bigint").alias("image_no"), "dir", change.alias("change"), "file_count", "bytes").where("change is not null")
    # Written last: with its changes, an image is done.
    found.write.parquet(f"{base}/changes/{name}")
    return spark.read.schema(CHANGES).parquet(f"{base}/changes/{name}")


def expired_directory_changes(spark: SparkSession, dumps: DataFrame, policy: RetentionPolicy, state_dir: str) -> DataFrame:
    """Add all complete dumps that the state lacks, in order, and return the changes of every dump after the first.

    ``policy`` holds for the newest dump; each older one is judged as of a day
    earlier than the one after it.
    """
    images = sorted(int(r["image_no"]) for r in complete_dumps(dumps).collect())
    out = spark.createDataFrame([], CHANGES)
    for age, image in zip(reversed(range(len(images))), images, strict=True):
        then = policy.with_options(as_of=policy.as_of - timedelta(days=age))
        changes = add_inventory(spark, text_inventory(dump_inventory(dumps, image)), then, image, state_dir)
        out = out.unionByName(changes) if image != images[0] else out
    return out
