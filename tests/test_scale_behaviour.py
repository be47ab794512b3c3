"""Behaviour that matters at scale: hot directories, and leaving well-split scans alone."""

import os

from pyspark.sql import functions as F

from lethe.functions import paths
from lethe.operators.directories import directory_size_rollup, expired_directories
from lethe.plans import retention
from lethe.sources.tables import read_table
from tests.test_edge_cases import POLICY


def made_up_inventory(spark, n=30000):
    """Made-up inventory: a third of all files sit in one directory, the rest spread over 1000."""
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    path = F.when(hot, F.format_string("/data/hot/f%d", "id")).otherwise(
        F.format_string("/data/d%d/f%d", F.col("id") % 1000, "id")
    )
    return ids.select(
        path.alias("path"),
        F.lit(2).cast("int").alias("replication"),
        F.lit("2024-01-01 00:00").alias("modificationtime"),
        F.when(F.col("id") == 1, F.lit("2024-01-30 00:00")).otherwise(F.lit("2024-01-02 00:00")).alias("accesstime"),
        F.lit(134217728).cast("bigint").alias("preferredblocksize"),
        F.lit(1).cast("int").alias("blockscount"),
        F.lit(10).cast("bigint").alias("filesize"),
        F.lit(0).cast("bigint").alias("nsquota"),
        F.lit(0).cast("bigint").alias("dsquota"),
        F.lit("-rw-r--r--").alias("permission"),
        F.lit("u").alias("username"),
        F.lit("g").alias("groupname"),
    )


def test_hot_directory_rolls_up_through_combiners(spark):
    inv = made_up_inventory(spark)
    got = {r["dir"]: r for r in expired_directories(inv, POLICY).collect()}
    assert got["/data/hot"]["file_count"] == 10000
    assert "/data/d1" not in got and "/data" not in got
    sizes = {r["dir"]: r["file_count"] for r in directory_size_rollup(inv).collect()}
    assert sizes["/"] == 30000 and sizes["/data"] == 30000 and sizes["/data/hot"] == 10000
    plan = expired_directories(inv, POLICY)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "SortAggregate" not in plan


def test_reading_a_table_adds_no_exchange(spark, scratch):
    for files in (1, 16):
        folder = os.path.join(scratch, f"tables-{files}")
        made_up_inventory(spark, 2000).repartition(files).write.parquet(os.path.join(folder, "fsimage.parquet"))
        assert "Exchange" not in read_table(spark, folder, "fsimage")._jdf.queryExecution().executedPlan().toString()


def test_items_are_never_joined_on_the_root(spark, monkeypatch):
    """All of them lie beneath it, so one task would get them all."""
    explode, joined = paths.explode_prefixes, []

    def watched(df, col, out, *args, **kwargs):
        prefixes = explode(df, col, out, *args, **kwargs)
        joined.append(prefixes.where(F.col(out).isin("", "/")))
        return prefixes

    for module in (paths, retention):
        monkeypatch.setattr(module, "explode_prefixes", watched)
    items = [("file", "/a/b/f"), ("file", "/c"), ("file", "/cd"), ("table", "hdfs://cluster/a"), ("partition", "hdfs://cluster/a")]
    reduced = lambda rows: sorted(map(tuple, retention.nested_target_reduction(spark.createDataFrame(rows, "kind string, location string")).collect()))
    assert reduced(items) == [("file", "/c"), ("file", "/cd"), ("partition", "/a"), ("table", "/a")]
    assert reduced([*items, ("table", "hdfs://cluster/")]) == [("table", "")]
    assert joined and all(names.isEmpty() for names in joined)
