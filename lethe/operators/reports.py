"""Inventory reports: owners, ages, trash, sizes and time filters.

Each report is a filter plus a grouped aggregate over the inventory; Spark
combines partial aggregates before the shuffle, so skewed groups (a busy
owner, one huge directory) cost no more than small ones.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.times import (
    epoch_text,
    format_utc,
    known_time,
    parse_dump_time,
    utc,
    utc_date,
    utc_hour,
)
from lethe.operators.directories import file_rows


def _newest_known_access():
    """Greatest known access time as a timestamp (hash-aggregable), rendered later."""
    return F.max(known_time("accesstime"))


def storage_by_owner(inventory: DataFrame) -> DataFrame:
    """Files, bytes and replicated bytes per owner, with the newest known read."""
    agg = file_rows(inventory).groupBy("username").agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("filesize").cast("bigint").alias("bytes"),
        F.sum(F.col("filesize") * F.col("replication")).cast("bigint").alias("replicated_bytes"),
        _newest_known_access().alias("newest_access"),
    )
    return agg.withColumn("newest_access", format_utc("newest_access"))


def inactive_owners(inventory: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Owners none of whose files has a known read at or after ``as_of - days``."""
    line = F.lit(utc(as_of)) - F.make_interval(days=F.lit(days))
    acc = known_time("accesstime")
    per_owner = file_rows(inventory).groupBy("username").agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("filesize").cast("bigint").alias("bytes"),
        _newest_known_access().alias("last_access"),
        F.max(F.when(acc >= line, 1).otherwise(0)).alias("active"),
    )
    return per_owner.where(F.col("active") == 0).drop("active").withColumn("last_access", format_utc("last_access"))


AGE_BUCKETS = (
    # (name, lowest age in days, highest age in days) of each access-age bucket.
    ("0-7", 0, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("91-365", 91, 365),
)


def access_age_histogram(inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Files and bytes per bucket of whole days since the last read."""
    acc = known_time("accesstime")
    secs = F.unix_seconds(F.lit(utc(as_of))) - F.unix_seconds(acc)
    age = F.floor(secs / F.lit(86400))
    bucket = F.when(acc.isNull(), "unknown").when(age < 0, "future")
    for name, lo, hi in AGE_BUCKETS:
        bucket = bucket.when((age >= lo) & (age <= hi), name)
    bucket = bucket.otherwise("366+")
    return file_rows(inventory).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"), F.sum("filesize").cast("bigint").alias("bytes")
    )


TRASH_PATH_REGEX = r"(?s)^/user/([^/]+)/\.Trash/([^/]+)/(.+)$"


def trash_usage(inventory: DataFrame) -> DataFrame:
    """What each user's trash holds per trash checkpoint folder."""
    files = file_rows(inventory).where(F.col("path").rlike(TRASH_PATH_REGEX))
    return files.groupBy(
        F.regexp_extract("path", TRASH_PATH_REGEX, 1).alias("trash_user"),
        F.regexp_extract("path", TRASH_PATH_REGEX, 2).alias("checkpoint"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("filesize").cast("bigint").alias("bytes"),
        F.min("modificationtime").alias("oldest_modified"),
    )


def file_size_quantiles(inventory: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile file size per top-level directory.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so rank error stays under ``1/accuracy`` of the group
    size however large or skewed the group is.
    """
    files = inventory.where(F.col("replication") > 0).select(
        F.concat(F.lit("/"), F.split("path", "/").getItem(1)).alias("top"), "filesize"
    )
    q = F.percentile_approx("filesize", [0.5, 0.9, 0.99], accuracy)
    return files.groupBy("top").agg(F.count(F.lit(1)).cast("bigint").alias("files"), q.alias("q")).select(
        "top",
        "files",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def distinct_owners_by_tree(inventory: DataFrame) -> DataFrame:
    """File count and distinct owners per second-level directory such as '/user/dev1'.

    The owner count is exact: a two-step aggregate first reduces the files
    to distinct (tree, owner) pairs with map-side combining, then counts
    them, so a tree holding most files is still split across tasks.
    """
    seg = F.split("path", "/")
    files = inventory.where((F.col("replication") > 0) & (F.size(seg) >= 4)).select(
        F.concat(F.lit("/"), seg.getItem(1), F.lit("/"), seg.getItem(2)).alias("tree"), "username"
    )
    pairs = files.groupBy("tree", "username").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("tree").agg(
        F.sum("n").cast("bigint").alias("files"), F.count("username").cast("bigint").alias("owners")
    )


def time_range_filter(inventory: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Files last read strictly inside (begin, end); unknown times are out."""
    acc = known_time("accesstime")
    keep = (F.col("replication") > 0) & (acc > F.lit(utc(begin))) & (acc < F.lit(utc(end)))
    return inventory.where(keep).select("path", "accesstime").dropDuplicates()


def hour_window_filter(inventory: DataFrame, begin_hour: int, end_hour: int) -> DataFrame:
    """Files last read during a daily hour window; begin > end wraps past midnight."""
    acc = known_time("accesstime")
    h = utc_hour(acc)
    if begin_hour < end_hour:
        window = (h >= begin_hour) & (h < end_hour)
    elif begin_hour > end_hour:
        window = (h >= begin_hour) | (h < end_hour)
    else:
        window = F.lit(True)
    files = inventory.where((F.col("replication") > 0) & acc.isNotNull()).select(
        "path", "accesstime", h.cast("int").alias("hour")
    )
    return files.where(window).dropDuplicates()


def expiry_dates(inventory: DataFrame, expire_days: int, as_of_day: date) -> DataFrame:
    """The day each file with a known read becomes eligible, and days left from ``as_of_day``."""
    acc = known_time("accesstime")
    files = inventory.where((F.col("replication") > 0) & acc.isNotNull()).select(
        "path", utc_date(acc).alias("access_day")
    )
    return files.select(
        "path",
        "access_day",
        F.date_add("access_day", expire_days).alias("expiry_day"),
        F.datediff(F.date_add("access_day", expire_days), F.lit(as_of_day)).cast("int").alias("days_left"),
    ).dropDuplicates()


def parse_times(inventory: DataFrame) -> DataFrame:
    """Typed access and modification times with a flag for text that can't be read."""
    bad = (parse_dump_time("modificationtime").isNull() & F.col("modificationtime").isNotNull()) | (
        parse_dump_time("accesstime").isNull() & F.col("accesstime").isNotNull()
    )
    return inventory.select(
        "path",
        known_time("modificationtime").alias("modification_ts"),
        known_time("accesstime").alias("access_ts"),
        bad.alias("bad_time"),
    )


def format_times(tbls: DataFrame) -> DataFrame:
    """Catalog epoch-second times as ``yyyy-MM-dd HH:mm`` text in UTC."""
    return tbls.select(
        "tbl_id",
        epoch_text("create_time").alias("created"),
        F.when(F.col("last_access_time") > 0, epoch_text("last_access_time")).alias("last_accessed"),
    )

