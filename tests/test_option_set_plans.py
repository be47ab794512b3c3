"""Catalog plans driven by stored option sets, and catalog objects stored at the cluster root."""

from datetime import datetime, timezone

import pytest
from lethe.operators.catalog import catalog_usage, file_table_attribution
from lethe.plans.retention import catalog_cleanup_plan
from lethe.policy import policy_from_options
from lethe.sources.tables import Catalog

AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
OPTIONS = (
    "option_set string, target_path string, avoid_path string, avoid_suffix string, avoid_prefix string, "
    "avoid_dbs string, avoid_tbls string, avoid_tbls_file string, expire string, hdfsroot string"
)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def small_catalog(spark, tables, partitions=()):
    """A made-up catalog of one database; tables and partitions are (id, name, location) and (id, table id, name, location)."""
    frame = spark.createDataFrame
    sds = [(t[0], t[2]) for t in tables] + [(p[0], p[3]) for p in partitions]
    return Catalog(
        frame([(1, "db", "hdfs://cluster/w")], "db_id long, name string, db_location_uri string"),
        frame([(i, 1, i, name, "MANAGED_TABLE", "etl") for i, name, _ in tables], "tbl_id long, db_id long, sd_id long, tbl_name string, tbl_type string, owner string"),
        frame(sds, "sd_id long, location string"),
        frame([(t, "dt", 0) for t in {p[1] for p in partitions}], "tbl_id long, pkey_name string, integer_idx int"),
        frame([(i, t, i, name) for i, t, name, _ in partitions], "part_id long, tbl_id long, sd_id long, part_name string"),
        frame([], "part_id long, part_key_val string, integer_idx int"),
    )


def small_inventory(spark, paths):
    """Made-up files, all last used long before the plans' date."""
    old = "2026-01-02 00:00"
    columns = "path string, replication int, modificationtime string, accesstime string, filesize long, username string"
    return spark.createDataFrame([(p, 2, old, old, 10, "etl") for p in paths], columns)


def test_table_at_the_cluster_root_holds_everything(spark):
    catalog = small_catalog(spark, [(1, "top", "hdfs://cluster/"), (2, "a", "hdfs://cluster/w/a")], [(3, 2, "dt=1", "hdfs://cluster/w/a/dt=1")])
    inventory = small_inventory(spark, ["/x", "/w/a/dt=1/1", "/w/other"])
    policy = policy_from_options({"expire": "3"}, AS_OF)
    assert catalog_cleanup_plan(inventory, catalog, policy).count() == 0
    assert {r["tbl_name"]: r["file_count"] for r in catalog_usage(inventory, catalog).collect()} == {"top": 3, "a": 1}
    owner = {r["path"]: (r["tbl_name"], r["part_name"]) for r in file_table_attribution(inventory, catalog).collect()}
    assert owner == {"/x": ("top", None), "/w/other": ("top", None), "/w/a/dt=1/1": ("a", "dt=1")}
