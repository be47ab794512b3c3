"""Partition name decoding, statements and the reports that have no SQL statement."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lethe import jobs
from lethe.operators.catalog import partition_spec
from lethe.plans.retention import partition_drop_statements
from lethe.sources.tables import read_inventory

CASES = [
    ("dt=2024-01-02/shard=1", [("dt", "2024-01-02"), ("shard", "1")], "`dt`='2024-01-02', `shard`='1'"),
    ("ts=2024-01-02 03%3A04", [("ts", "2024-01-02 03:04")], "`ts`='2024-01-02 03:04'"),
    ("k=a%2Fb%3Dc", [("k", "a/b=c")], "`k`='a/b=c'"),
    ("k=a+b", [("k", "a+b")], "`k`='a+b'"),
    ("k=it%27s", [("k", "it's")], "`k`='it\\'s'"),
    ("k=100%", [("k", "100%")], "`k`='100%'"),
    ("k=%zz%4", [("k", "%zz%4")], "`k`='%zz%4'"),
    ("k=back%5Cslash", [("k", "back\\slash")], "`k`='back\\\\slash'"),
    ("region=cn%2Fsouth/dt=__HIVE_DEFAULT_PARTITION__", [("region", "cn/south"), ("dt", "__HIVE_DEFAULT_PARTITION__")],
     "`region`='cn/south', `dt`='__HIVE_DEFAULT_PARTITION__'"),
    ("k=%E4%B8%AD", [("k", "中")], "`k`='中'"),
    ("k=a=b", [("k", "a=b")], "`k`='a=b'"),
]


@pytest.mark.parametrize("name,pairs,clause", CASES)
def test_partition_spec_decoding(spark, name, pairs, clause):
    df = spark.createDataFrame([(1, name)], "part_id bigint, part_name string")
    row = partition_spec(df).first()
    assert [(p["key"], p["value"]) for p in row["spec"]] == pairs
    assert row["clause"] == clause


def test_partition_drop_statement_quotes_names(spark):
    plan = spark.createDataFrame([("d`b", "t", "k=it%27s")], "dbname string, tbl_name string, part_name string")
    stmt = partition_drop_statements(plan).first()["statement"]
    assert stmt == "ALTER TABLE `d``b`.`t` DROP IF EXISTS PARTITION (`k`='it\\'s')"


@pytest.fixture(scope="module")
def sf(tables_root):
    return str(tables_root / "sf0.001")


def test_file_size_quantiles_ranks_are_close(spark, sf):
    got = {r["top"]: r for r in jobs.file_size_quantiles(spark, sf).collect()}
    sizes = defaultdict(list)
    for r in read_inventory(spark, sf).where("replication > 0").select("path", "filesize").collect():
        sizes["/" + r["path"].split("/")[1]].append(r["filesize"])
    assert set(got) == set(sizes)
    for top, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[top]["files"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[top][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (top, q)


def test_distinct_owners_by_tree_matches_brute_force(spark, sf):
    got = {r["tree"]: (r["files"], r["owners"]) for r in jobs.distinct_owners_by_tree(spark, sf).collect()}
    files, owners = Counter(), defaultdict(set)
    for r in read_inventory(spark, sf).where("replication > 0").select("path", "username").collect():
        seg = r["path"].split("/")
        if len(seg) >= 4:
            t = "/" + seg[1] + "/" + seg[2]
            files[t] += 1
            owners[t].add(r["username"])
    assert got == {t: (files[t], len(owners[t])) for t in files}


def test_multi_option_plan_equals_one_plan_per_option_set(spark, sf):
    from lethe.policy import policy_from_options
    from lethe.operators.files import file_cleanup_plan
    from lethe.sources.tables import read_table

    got = {r["option_set"]: (r["planned_files"], r["planned_bytes"]) for r in jobs.multi_option_plan(spark, sf).collect()}
    valid = {r["option_set"] for r in jobs.option_set_validation(spark, sf).where("valid").collect()}
    assert set(got) == valid
    inv = read_inventory(spark, sf)
    for row in read_table(spark, sf, "clean_options").collect():
        if row["option_set"] not in valid:
            continue
        plan = file_cleanup_plan(inv, policy_from_options(row.asDict(), jobs.AS_OF))
        n, b = plan.agg(F.count(F.lit(1)), F.coalesce(F.sum("filesize"), F.lit(0))).first()
        assert got[row["option_set"]] == (n, b), row["option_set"]


def test_partition_key_consistency_matches_brute_force(spark, sf):
    from urllib.parse import unquote_to_bytes

    from lethe.sources.tables import read_catalog

    def decode(s):
        return unquote_to_bytes(s).decode("utf-8", errors="replace") if s is not None else None

    c = read_catalog(spark, sf)
    keys = defaultdict(dict)
    for r in c.partition_keys.collect():
        keys[r["tbl_id"]][r["pkey_name"]] = r["integer_idx"]
    vals = defaultdict(dict)
    for r in c.partition_key_vals.collect():
        vals[r["part_id"]][r["integer_idx"]] = r["part_key_val"]
    want = {}
    for p in c.partitions.collect():
        segs = [s.split("=", 1) for s in p["part_name"].split("/")]
        names = [decode(s[0]).lower() for s in segs]
        values = [decode(s[1]) if len(s) > 1 else None for s in segs]
        table_keys = [k.lower() for k, _ in sorted(keys[p["tbl_id"]].items(), key=lambda kv: kv[1])]
        if names != table_keys:
            want[p["part_id"]] = "keys"
        elif any(v is None or vals[p["part_id"]].get(i) != v for i, v in enumerate(values)):
            want[p["part_id"]] = "values"
    got = {r["part_id"]: r["problem"] for r in jobs.partition_key_consistency(spark, sf).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_empty_directory_prune_matches_iterative_pruning(spark, tables_root, dataset):
    from lethe.operators.files import file_cleanup_plan

    d = tables_root / dataset
    if not d.exists():
        d = tables_root.parent / dataset
    inv = read_inventory(spark, str(d))
    planned = {r["path"] for r in file_cleanup_plan(inv, jobs.DAILY_POLICY).select("path").collect()}
    rows = inv.select("path", "replication", "nsquota", "dsquota").distinct().collect()
    remaining = [r["path"] for r in rows if (r["replication"] is None or r["replication"] > 0) and r["path"] not in planned]
    dirs = {}
    for r in rows:
        if r["replication"] == 0:
            ok = (
                r["path"] != "/"
                and ".Trash" not in r["path"].split("/")
                and not ((r["nsquota"] or 0) > 0 or (r["dsquota"] or 0) > 0)
            )
            dirs[r["path"]] = dirs.get(r["path"], True) and ok

    def parent(p):
        return p.rsplit("/", 1)[0] if "/" in p else ""

    file_parents = Counter(parent(p) for p in remaining)
    present = set(dirs)
    child_dirs = Counter(parent(p) for p in present)
    removed = set()
    changed = True
    while changed:
        changed = False
        for p in sorted(present):
            if dirs[p] and file_parents[p] == 0 and child_dirs[p] == 0:
                present.discard(p)
                removed.add(p)
                child_dirs[parent(p)] -= 1
                changed = True
    got = {r["dir"]: r["depth"] for r in jobs.empty_directory_prune(spark, str(d)).collect()}
    assert set(got) == removed
    assert all(got[p] == len([s for s in p.split("/") if s]) for p in got)
