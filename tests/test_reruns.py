"""Stopped and repeated runs, and names that simple patterns miss. All rows here are made up for the tests."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from lethe.operators.directories import expired_directories, quota_usage
from lethe.policy import RetentionPolicy
from lethe.streaming.dumps import DUMP_LINE_SCHEMA, DumpStore, published_inventory, run_dump_stream
from lethe.streaming.outcomes import row_hash

INVENTORY = (
    "path string, replication int, modificationtime string, accesstime string, preferredblocksize bigint, blockscount int, "
    "filesize bigint, nsquota bigint, dsquota bigint, permission string, username string, groupname string"
)
OLD, NEW = "2025-01-01 00:00", "2026-11-30 00:00"
POLICY = RetentionPolicy(as_of=datetime(2026, 12, 1, tzinfo=timezone.utc), expire_days=30)


def entry(path, time=OLD, replication=2, quota=-1):
    return (path, replication, time, time, 1, 1, 10, quota, -1, "rw", "u", "g")


@pytest.mark.parametrize("mark", ["\n", "\r", "\x85", "\u2028"])
def test_a_live_file_below_an_odd_name_keeps_its_directories(spark, mark):
    rows = [entry("/a/old"), entry(f"/a/x{mark}y/live", NEW), entry("/b/old")]
    found = {r["dir"] for r in expired_directories(spark.createDataFrame(rows, INVENTORY), POLICY).select("dir").collect()}
    assert found == {"/b"}


def test_the_root_counts_everything_beneath_it(spark):
    rows = [entry("/", replication=0, quota=3), entry("/a", replication=0), entry("/a/x"), entry("/a/y"), entry("/z")]
    (root,) = quota_usage(spark.createDataFrame(rows, INVENTORY)).collect()
    assert (root["dir"], root["names_used"], root["over_names"]) == ("/", 5, True)


def dump(name, *paths):
    return [(name, i, f"{p},2,{OLD},{OLD},1,1,10,0,0,rw,u,g") for i, p in enumerate(paths)]


def test_an_unfinished_dump_is_not_published(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), DumpStore(os.path.join(scratch, "state"))

    def land(rows):
        spark.createDataFrame(rows, DUMP_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_dump_stream(spark, landing, state, os.path.join(scratch, "checkpoint"))
        return published_inventory(spark, state).count()

    assert land([*dump("fsimage_1", "/a", "/b"), ("fsimage_1.md5", 0, "sum")]) == 2
    assert land(dump("fsimage_2", "/a")) == 2
    assert land([("fsimage_2.md5", 0, "sum")]) == 1


def test_outcomes_a_microsecond_apart_are_two_steps(spark):
    times = ["2026-01-01 00:00:00.000001", "2026-01-01 00:00:00.000002"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp").alias("event_time"))
    assert rows.select(row_hash(["event_time"])).distinct().count() == 2
