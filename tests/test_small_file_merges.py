"""Merges of small files: the rules hold for every directory, whatever the sizes. All files are made up."""

import random
from collections import defaultdict

import pytest

from lethe.plans.small_file_merges import BLOCK_BYTES, small_file_merge_plan
from lethe.sources.tables import read_inventory

FILES = "path string, replication int, filesize bigint"


def check(plan, files, block):
    """Every file once, no merge over a block, no two of a directory that fit together, numbers without gaps."""
    assert sorted((r["path"], r["filesize"]) for r in plan) == sorted(files.items())
    merges = defaultdict(lambda: defaultdict(int))
    for r in plan:
        assert r["dir"] == r["path"].rpartition("/")[0]
        merges[r["dir"]][r["merge_no"]] += r["filesize"]
    for sizes in merges.values():
        assert sorted(sizes) == list(range(1, len(sizes) + 1))
        assert max(sizes.values()) <= block
        assert len(sizes) == 1 or sum(sorted(sizes.values())[:2]) > block


def expected_files(rows, block):
    """The files to merge, by a plain reading of the rules."""
    counts, sizes = defaultdict(int), {}
    for path, replication, size in {(r[0], r[1], r[2]) for r in rows}:
        if (replication or 0) > 0:
            counts[path.rpartition("/")[0]] += size is not None and size < 1 << 20
            sizes[path] = max(sizes.get(path, 0), size or 0)
    return {p: s for p, s in sizes.items() if counts[p.rpartition("/")[0]] >= 100 and s < block and not p.endswith((".jar", ".xml"))}


@pytest.mark.parametrize("per_part", [1_000_000, 60])
def test_merges_of_all_kinds_of_sizes(spark, per_part):
    rng = random.Random(per_part)
    block = 1000
    size = {
        "even": lambda: rng.randrange(1, 1200),
        "tiny": lambda: rng.choice([0, 0, 1, 2, 3]),
        "empty": lambda: 0,
        "halves": lambda: rng.choice([499, 500, 501, 1, 999, 1000]),
        "mixed": lambda: int(1000 ** rng.random()),
        "unknown": lambda: rng.choice([None, 5]),
    }
    rows = [(f"/{name}/f{i}", 3, draw()) for name, draw in size.items() for i in range(rng.randrange(210, 400))]
    rows += [(f"/one/{i}", 1, 1 if i else 980) for i in range(100)] + [(f"/few/{i}", 1, 1) for i in range(99)]
    rows += [("/even/a.jar", 3, 5), ("/even/a.JAR", 3, 5), ("/even/f0", 3, 999), ("/even/dir", 0, 0), ("/even/bad", None, 5), rows[1]]
    plan = small_file_merge_plan(spark.createDataFrame(rows, FILES), block, files_per_part=per_part).collect()
    check(plan, expected_files(rows, block), block)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_merges_of_a_stored_inventory(spark, tables_root, dataset):
    inventory = read_inventory(spark, str(tables_root / dataset))
    # Rows that differ in any column count for the report of crowded directories.
    rows = inventory.dropDuplicates().select("path", "replication", "filesize").collect()
    plan = small_file_merge_plan(inventory).collect()
    assert {r["path"] for r in plan} >= set(expected_files(rows, BLOCK_BYTES))
    check(plan, {r["path"]: r["filesize"] for r in plan}, BLOCK_BYTES)


def test_nothing_to_merge(spark):
    assert small_file_merge_plan(spark.createDataFrame([], FILES)).count() == 0
