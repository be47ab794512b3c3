"""Thousands of path rules against plain Python. Paths are made up for the tests."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lethe.functions.paths import under_any
from lethe.operators.files import file_cleanup_plan
from lethe.policy import RetentionPolicy

OLD = "2026-01-01 00:00"


def covered(path, prefixes):
    return any(path == p or path.startswith(p + "/") for p in prefixes)


@pytest.mark.parametrize("n", [1, 10, 11, 400])
def test_rules_match_whole_segments_at_any_depth(spark, n):
    draw = random.Random(n)
    name = lambda: "/" + "/".join(draw.choice(["a", "aa", "b", "b c", "é", "a%", "it's", "\\\\"]) for _ in range(draw.randint(1, 5)))
    prefixes, paths = [name() for _ in range(n)], [name() for _ in range(600)] + ["a", "", "/", "//a"]
    rows = spark.createDataFrame([(p,) for p in paths], "path string").withColumns({"under": under_any("path", prefixes), "same": under_any(F.col("path"), prefixes)}).collect()
    assert all(r["same"] == r["under"] for r in rows)
    assert {r["path"]: r["under"] for r in rows} == {p: covered(p, prefixes) for p in paths}
    assert under_any("path", []) is None
    assert spark.createDataFrame([("/a",)], "path string").where(under_any("path", [*prefixes, ""])).count() == 1


def test_ten_thousand_rules_are_a_plain_filter(spark):
    targets, avoided = [f"/user/u{i}" for i in range(10_000)], [f"/user/u{i}/keep/{i}" for i in range(0, 10_000, 2)]
    policy = RetentionPolicy(as_of=datetime(2026, 12, 1, tzinfo=timezone.utc), expire_days=3, target_paths=tuple(targets), avoid_paths=tuple(avoided))
    files = spark.range(40_000).select(
        F.concat(F.lit("/user/u"), F.col("id") % 20_000, F.when(F.col("id") < 20_000, "/x").otherwise(F.concat(F.lit("/keep/"), F.col("id") % 20_000, F.lit("/x")))).alias("path"),
        F.lit(2).alias("replication"), F.lit(OLD).alias("modificationtime"), F.lit(OLD).alias("accesstime"), F.lit(1).alias("filesize"), F.lit("u").alias("username"),
    )
    assert files.where(policy.eligible()).count() == 10_000 + 5_000
    plan = files.where(policy.eligible())._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert file_cleanup_plan(files, policy).count() == 15_000


def test_a_period_longer_than_all_time_plans_nothing(spark):
    files = spark.createDataFrame([("/a", 2, t, t) for t in (OLD, "1970-01-02 00:00", "1970-01-01 08:00")], "path string, replication int, modificationtime string, accesstime string")
    for days, planned in ((3, 2), (20_000, 1), (1_000_000, 0), (10**12, 0)):
        policy = RetentionPolicy(as_of=datetime(2026, 12, 1, tzinfo=timezone.utc), expire_days=days)
        assert files.where(policy.eligible()).count() == planned
