"""Grouping the files of crowded directories into merges of up to one block."""

from __future__ import annotations

import math
from bisect import bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.functions.paths import parent_dir
from lethe.operators.directories import small_files_report
from lethe.session import materialize, ship_package

BLOCK_BYTES = 134217728
# Files of one directory and size class that are numbered in one task.
FILES_PER_PART = 1_000_000


def number_merges(cells: pd.DataFrame, block_bytes: int) -> pd.DataFrame:
    """Number the merges of one directory, and put its remainders together.

    Each row is a size class in one part of the directory: ``full`` merges
    that are over half full, the smallest of them (``least_bytes``,
    ``least_no``), and ``rest_bytes`` of files left over, if ``has_rest``.
    Adds ``first``, the number before the row's full merges, and ``rest_no``,
    the merge that takes its remainder.
    """
    cells = cells.sort_values("rest_bytes", ascending=False, kind="stable").reset_index(drop=True)
    cells["first"] = cells["full"].cumsum() - cells["full"]
    last = int(cells["full"].sum())
    have = cells[cells["full"] > 0]
    least = min(zip(have["least_bytes"], have["first"] + have["least_no"] + 1, strict=True), default=None)
    numbers, open_merges = [], []  # the latter by (bytes, number), in order
    for has_rest, size in zip(cells["has_rest"], cells["rest_bytes"], strict=True):
        if not has_rest:
            numbers.append(0)
            continue
        # The fullest merge that has room; a new one only if none has.
        at = bisect_right(open_merges, (block_bytes - size, math.inf)) - 1
        if at < 0:
            last += 1
        filled, number = open_merges.pop(at) if at >= 0 else (0, last)
        insort(open_merges, (filled + size, number))
        numbers.append(number)
    # No two of these fit together, and only the emptiest may still fit into a full one. The last number then takes its place.
    if open_merges and least and open_merges[0][0] + least[0] <= block_bytes:
        emptiest = open_merges[0][1]
        moved = {emptiest: least[1]} | ({last: emptiest} if last != emptiest else {})
        numbers = [moved.get(n, n) for n in numbers]
    cells["rest_no"] = numbers
    return cells[["dir", "times", "part", "full", "first", "rest_no"]]


def small_file_merge_plan(
    inventory: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    avoid_suffixes: tuple[str, ...] = (".jar", ".xml"),
    files_per_part: int = FILES_PER_PART,
) -> DataFrame:
    """Which files of directories crowded with small files to merge with each other.

    Takes the files directly inside the directories of
    :func:`small_files_report` that are smaller than a block and have none of
    the suffixes. Rows of one path are one file of the greatest size. No merge
    exceeds a block, and no two merges of a directory would fit into one, so
    there are less than twice as many as needed. Output: path, dir, filesize
    and merge_no, from 1 in each directory.

    If a file fits into a block ``times`` times, but not much more often, that
    many of its kind nearly fill one, and always more than half of it. So files
    are only counted off within their size class, in as many tasks as a
    directory needs; what is left over, less than a block for each class and
    part, is put together per directory.
    """
    spark = inventory.sparkSession
    ship_package(spark)
    crowded = small_files_report(inventory).select("dir", F.ceil(F.col("total_files") / files_per_part).alias("parts"))
    files = inventory.where(F.col("replication") > 0).groupBy("path").agg(F.max(F.coalesce("filesize", F.lit(0))).cast("bigint").alias("filesize"))
    for suffix in avoid_suffixes:
        files = files.where(~F.col("path").endswith(suffix))
    files = files.where(F.col("filesize") < block_bytes).withColumn("dir", parent_dir("path")).join(crowded, "dir")
    # How often a file fits into a block, with all but the first three binary digits cleared; 0 for empty files, which never fill anything.
    fits = F.when(F.col("filesize") > 0, F.floor(F.lit(block_bytes) / F.col("filesize"))).otherwise(0)
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(fits)) - 3, F.lit(0)))
    times = (F.floor(fits / unit) * unit).cast("bigint")
    cell = ["dir", "times", "part"]
    files = files.select("path", "dir", "filesize", times.alias("times"), F.pmod(F.xxhash64("path"), F.col("parts")).alias("part"))
    at = F.row_number().over(Window.partitionBy(*cell).orderBy("path")) - 1
    counted = materialize(files.withColumn("no", F.when(F.col("times") > 0, F.floor(at / F.col("times"))).otherwise(0)))
    merges = counted.groupBy(*cell, "no").agg(F.count(F.lit(1)).alias("n"), F.sum("filesize").alias("bytes"))
    full = F.col("n") == F.col("times")
    cells = merges.groupBy(*cell).agg(
        F.count(F.when(full, 1)).alias("full"),
        F.min(F.when(full, F.struct("bytes", "no"))).alias("least"),
        F.max(~full).alias("has_rest"),
        F.coalesce(F.sum(F.when(~full, F.col("bytes"))), F.lit(0)).alias("rest_bytes"),
    )
    cells = cells.select(*cell, "full", F.coalesce("least.bytes", F.lit(0)).alias("least_bytes"), F.coalesce("least.no", F.lit(0)).alias("least_no"), "has_rest", "rest_bytes")
    numbered = cells.groupBy("dir").applyInPandas(
        lambda rows: number_merges(rows, block_bytes), "dir string, times bigint, part bigint, full bigint, first bigint, rest_no bigint"
    )
    merge_no = F.when(F.col("no") < F.col("full"), F.col("first") + F.col("no") + 1).otherwise(F.col("rest_no"))
    return counted.join(numbered, cell).select("path", "dir", "filesize", merge_no.cast("bigint").alias("merge_no"))
