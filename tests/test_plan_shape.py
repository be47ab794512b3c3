"""Physical plan shape of the cleanup plans, and the safety law they must keep."""

import re

import pytest
from pyspark.sql import functions as F

from lethe import jobs
from lethe.functions.paths import cluster_path
from lethe.operators.catalog import catalog_objects, partition_catalog, table_rows
from lethe.plans.retention import _objects
from lethe.sources.tables import read_catalog, read_inventory

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(tables_root):
    return str(tables_root / "sf0.001")


def test_file_plan_is_one_pushed_down_scan_and_one_exchange(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = physical(jobs.file_cleanup_plan(spark, sf))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(replication,0)" in plan
    assert "LessThan(accesstime,2026-11-28 00:00)" in plan
    assert "StringEndsWith(path,.jar)" in plan
    assert plan.count("Exchange") <= 2
    assert not any(k in plan for k in FORBIDDEN)


@pytest.mark.parametrize(
    "name", ["expired_directories", "table_cleanup_plan", "partition_cleanup_plan", "combined_cleanup_plan"]
)
def test_plans_have_no_python_or_cross_joins(spark, sf, name):
    df = getattr(jobs, name)(spark, sf)
    df.write.format("noop").mode("overwrite").save()
    plan = physical(df)
    assert not any(k in plan for k in FORBIDDEN), name


@pytest.mark.parametrize("objects", [table_rows, partition_catalog, catalog_objects, lambda catalog: _objects(catalog, "hdfs://cluster")])
def test_storage_locations_are_never_broadcast(spark, sf, objects):
    """There are as many as partitions, and their files are far smaller than their rows."""
    joins = re.findall(r"(\w+Join) \[(?:part_)?sd_id", physical(objects(read_catalog(spark, sf))))
    assert joins and set(joins) == {"SortMergeJoin"}


def test_directory_rollup_is_hash_aggregated(spark, sf):
    plan = physical(jobs.expired_directories(spark, sf))
    assert "SortAggregate" not in plan


def test_safe_plans_never_hold_a_live_protected_or_unknown_file(spark, sf):
    inv = read_inventory(spark, sf)
    eligible = jobs.DAILY_POLICY.eligible_flag()
    rep = F.col("replication")
    blockers = inv.where((rep > 0) | (rep.isNull() & (F.col("path") != "Path"))).where(~eligible).select("path")
    tables = jobs.table_cleanup_plan(spark, sf).select(cluster_path("location").alias("dir"))
    parts = jobs.partition_cleanup_plan(spark, sf).select(cluster_path("part_location").alias("dir"))
    planned = tables.unionByName(parts).where(F.col("dir").isNotNull())
    bad = blockers.join(planned, F.col("path").startswith(F.concat(F.col("dir"), F.lit("/"))))
    assert bad.count() == 0
    assert planned.count() > 0


def test_backtest_splits_each_dump_line_once(spark, sf):
    """Its filters name parsed columns many times."""
    assert physical(jobs.retention_backtest(spark, sf)).count("split(line") == 1
