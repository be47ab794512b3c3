"""Hand-written inventories that exercise each selection rule on its own."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lethe.operators.directories import expired_directories
from lethe.operators.files import file_cleanup_plan, file_cleanup_plan_literal
from lethe.policy import PolicyError, RetentionPolicy, policy_from_options

SCHEMA = (
    "path string, replication int, modificationtime string, accesstime string, preferredblocksize bigint, "
    "blockscount int, filesize bigint, nsquota bigint, dsquota bigint, permission string, username string, "
    "groupname string"
)

# Made-up inventory: one directory per rule, cutoff 2024-01-24 00:00.
ROWS = [
    ("/w/empty", 0, "2024-01-01 00:00", "1970-01-01 00:00", 0, 0, 0, -1, 10737418240, "drwxr-xr-x", "etl", "data"),
    ("/w/cold/a", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 10, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/cold/b", 2, "2024-01-01 00:00", "2024-01-23 23:59", 134217728, 1, 20, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/edge/a", 2, "2024-01-01 00:00", "2024-01-24 00:00", 134217728, 1, 30, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/mixed/old", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 40, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/mixed/new", 2, "2024-01-01 00:00", "2024-01-30 00:00", 134217728, 1, 50, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/guarded/old", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 60, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/guarded/x.jar", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 70, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/nested/old", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 80, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/nested/sub/new", 2, "2024-01-01 00:00", "2024-01-30 00:00", 134217728, 1, 90, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/deep/sub/old", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 100, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/noatime/a", 2, "2024-01-01 00:00", "1970-01-01 00:00", 134217728, 1, 110, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/appended/a", 2, "2024-01-30 00:00", "2024-01-02 00:00", 134217728, 1, 120, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/comma/a,b", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 130, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/keep/_keep-1", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 5, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/odd/bad", 2, "2024-01-01 00:00", "2024-02-30 00:00", 134217728, 1, 5, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/trash/.Trash/x", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 5, 0, 0, "-rw-r--r--", "etl", "data"),
    ("/w/cold/a", 2, "2024-01-01 00:00", "2024-01-02 00:00", 134217728, 1, 10, 0, 0, "-rw-r--r--", "etl", "data"),
    ("Path", None, "ModificationTime", "AccessTime", None, None, None, None, None, "Permission", "UserName", "GroupName"),
]

POLICY = RetentionPolicy(
    as_of=datetime(2024, 1, 31, tzinfo=timezone.utc),
    expire_days=7,
    avoid_suffixes=(".jar", ".xml"),
    avoid_prefixes=("_keep",),
)


@pytest.fixture(scope="module")
def inventory(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_cutoff_is_strict_and_to_the_minute():
    assert POLICY.cutoff_text == "2024-01-24 00:00"


def test_file_plan_rules(inventory):
    got = {r["path"] for r in file_cleanup_plan(inventory, POLICY).collect()}
    assert got == {
        "/w/cold/a",
        "/w/cold/b",
        "/w/mixed/old",
        "/w/guarded/old",
        "/w/nested/old",
        "/w/deep/sub/old",
        "/w/comma/a,b",
    }


def test_file_plan_removes_repeated_rows(inventory):
    assert file_cleanup_plan(inventory, POLICY).where(F.col("path") == "/w/cold/a").count() == 1


def test_expired_directories_need_every_file_beneath_eligible(inventory):
    got = {r["dir"]: r for r in expired_directories(inventory, POLICY).collect()}
    assert set(got) == {"/w/cold", "/w/deep", "/w/deep/sub", "/w/comma"}
    assert got["/w/cold"]["file_count"] == 2 and got["/w/cold"]["bytes"] == 30
    assert got["/w/cold"]["last_access"] == "2024-01-23 23:59"
    assert got["/w/cold"]["hdfs_abs_path"] == "hdfs://cluster/w/cold"


def test_literal_rules_differ_where_documented(inventory):
    got = {r["path"] for r in file_cleanup_plan_literal(inventory, POLICY).collect()}
    # Never-recorded times count as old and modification time is ignored.
    assert "/w/noatime/a" in got and "/w/appended/a" in got
    assert "/w/guarded/x.jar" not in got


def test_longer_expiry_or_more_protection_never_adds_rows(inventory):
    base = {r["path"] for r in file_cleanup_plan(inventory, POLICY).collect()}
    longer = {r["path"] for r in file_cleanup_plan(inventory, POLICY.with_options(expire_days=30)).collect()}
    guarded = {
        r["path"] for r in file_cleanup_plan(inventory, POLICY.with_options(avoid_paths=("/w/cold",))).collect()
    }
    assert longer <= base and guarded <= base
    assert not any(p.startswith("/w/cold/") for p in guarded)


def test_target_paths_match_whole_segments(spark):
    rows = [
        (p, 1, "2024-01-01 00:00", "2024-01-01 00:00", 1, 1, 1, 0, 0, "-", "u", "g")
        for p in ["/user/u1/a", "/user/u10/a", "/user/u1", "/user/u1x"]
    ]
    inv = spark.createDataFrame(rows, SCHEMA)
    pol = POLICY.with_options(target_paths=("/user//u1/",))
    got = {r["path"] for r in file_cleanup_plan(inv, pol).collect()}
    assert got == {"/user/u1/a", "/user/u1"}


def test_policy_validation():
    with pytest.raises(PolicyError):
        RetentionPolicy(as_of=datetime(2024, 1, 1), expire_days=0)
    with pytest.raises(PolicyError):
        policy_from_options({"expire": "seven"}, datetime(2024, 1, 1))
    with pytest.raises(PolicyError):
        policy_from_options({"expire": "3", "target_path": "data"}, datetime(2024, 1, 1))
    with pytest.raises(PolicyError):
        policy_from_options({"expire": "3", "hdfsroot": "hdfs://cluster/"}, datetime(2024, 1, 1))
    p = policy_from_options({"expire": " 30 ", "avoid_suffix": ".jar, .xml", "target_path": "/a,,/b"}, datetime(2024, 1, 1))
    assert p.expire_days == 30 and p.avoid_suffixes == (".jar", ".xml") and p.target_paths == ("/a", "/b")


def test_day_ranges_are_inclusive_and_empty_when_reversed(spark):
    from datetime import date

    from lethe.functions.times import day_range, days_before

    df = spark.createDataFrame(
        [(date(2024, 1, 30), date(2024, 2, 2)), (date(2024, 1, 2), date(2024, 1, 1))], "b date, e date"
    )
    got = [r["days"] for r in df.select(day_range("b", "e").alias("days")).collect()]
    assert got[0] == [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2)]
    assert got[1] == []
    before = df.select(days_before("b", 2).alias("d"), days_before("b", 0).alias("z")).first()
    assert before["d"] == [date(2024, 1, 28), date(2024, 1, 29)] and before["z"] == []
