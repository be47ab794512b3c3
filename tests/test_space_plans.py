"""Plans that free space and that clean up unowned data, over small made-up inventories."""

from lethe.jobs import DAILY_POLICY
from lethe.plans.space_target import space_target_plan
from lethe.plans.unmanaged import unmanaged_cleanup_plan
from lethe.sources.tables import Catalog

INVENTORY = "path string, replication int, modificationtime string, accesstime string, filesize bigint, nsquota bigint, dsquota bigint"
OLD, OLDER, FRESH = "2026-06-01 10:00", "2025-06-01 10:00", "2026-11-30 10:00"


def inventory(spark, files, dirs=()):
    rows = [(path, rep, OLDER, read, size, None, None) for path, rep, read, size in files]
    return spark.createDataFrame(rows + [(path, 0, OLD, OLD, 0, names, space) for path, names, space in dirs], INVENTORY)


def catalog(spark, tables, partitions):
    """A catalog with tables at the given locations, and partitions (table number, name, location) of them."""
    df = spark.createDataFrame
    sds = [(i, location) for i, location in enumerate(tables)] + [(100 + i, p[2]) for i, p in enumerate(partitions)]
    return Catalog(
        dbs=df([(1, "db")], "db_id bigint, name string"),
        tbls=df([(i, 1, i, f"t{i}", "MANAGED_TABLE") for i in range(len(tables))], "tbl_id bigint, db_id bigint, sd_id bigint, tbl_name string, tbl_type string"),
        sds=df(sds, "sd_id bigint, location string"),
        partition_keys=df([], "tbl_id bigint, pkey_name string, integer_idx int"),
        partitions=df([(i, p[0], 100 + i, p[1]) for i, p in enumerate(partitions)], "part_id bigint, tbl_id bigint, sd_id bigint, part_name string"),
        partition_key_vals=df([], "part_id bigint, part_key_val string, integer_idx int"),
    )


def test_whole_directories_move_where_nothing_must_stay(spark):
    files = [
        ("/a/x/1", 3, OLD, 5), ("/a/y/2", 3, OLDER, None), ("/a/y/2", 3, OLD, 7),
        ("/b/old", 3, OLD, 1), ("/b/new", 3, FRESH, 1),
        ("/c/table/1", 3, OLD, 1), ("/c/table10/1", 3, OLD, 2),
        ("/d/1", 3, OLD, 1), ("/e/quota/1", 3, OLD, 1), ("/e/plain/1", 3, OLD, 1), ("/g/1", 3, OLD, 1),
        ("/h/1", 3, OLD, 1), ("/h/1", None, OLD, 1), ("/h/2", 3, OLD, 1), ("/top", 3, OLD, 1), ("/k/1", 3, OLD, 1), ("/k/2", 3, OLD, 1),
    ]
    dirs = [("/a", None, -1), ("/e/quota", 10, None), ("/g/.Trash", None, None), ("/empty", None, None)]
    owners = catalog(spark, ["hdfs://elsewhere:8020//c/table/", "s3://bucket/k/1"], [(0, "p=1", "viewfs://x/d/part")])
    found = unmanaged_cleanup_plan(inventory(spark, files, dirs), owners, DAILY_POLICY)
    one = lambda path, size=1: ("file", path, 1, size, OLD)
    assert sorted(map(tuple, found.collect())) == sorted([
        ("directory", "/a", 2, 12, OLD), ("directory", "/c/table10", 1, 2, OLD), ("directory", "/e/plain", 1, 1, OLD),
        one("/b/old"), one("/d/1"), one("/e/quota/1"), one("/g/1"), one("/h/2"), one("/top"), one("/k/2"),
    ])


def test_a_table_at_the_root_owns_everything(spark):
    found = unmanaged_cleanup_plan(inventory(spark, [("/a/1", 3, OLD, 5), ("/top", 3, OLD, 5)]), catalog(spark, ["hdfs://cluster/"], []), DAILY_POLICY)
    assert found.count() == 0


def test_coldest_files_go_until_the_target_is_met(spark):
    day = lambda n: f"2026-05-{n:02} 10:00"
    files = [("/1", 1, day(1), 5), ("/2", 2, day(2), 5), ("/3", 1, day(2), 1), ("/4", 1, day(3), 5), ("/new", 1, FRESH, 79)]
    plan = lambda rows, percent=80: sorted(map(tuple, space_target_plan(inventory(spark, rows), DAILY_POLICY, percent).collect()))
    # Of 100, 16 are free after the second day and 21 after the third.
    expected = [("/1", day(1), 5, 5), ("/2", day(2), 10, 16), ("/3", day(2), 1, 16), ("/4", day(3), 5, 21)]
    assert plan(files) == expected
    assert plan(files, 84) == expected[:3]
    assert plan(files, 10) == expected
    assert plan([("/1", 1, day(1), 5), ("/1", 1, FRESH, 5), ("/2", 1, day(2), None)]) == [("/2", day(2), 0, 0)]
    assert plan([]) == []
