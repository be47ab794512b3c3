"""Text dumps read in many blocks against plain Python. File contents are made up for the tests."""

import os

import pytest

from lethe.sources.dump_files import complete_dump_files, load_dump_files, read_dump_files, read_dump_history

GOOD = "/a/{},2,2026-11-01 00:00,2026-11-01 00:00,128,1,5,0,0,-rw,ana,ana"


@pytest.fixture
def small_blocks(spark):
    """Blocks of a few lines, several to a task."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    spark.conf.set("spark.sql.files.openCostInBytes", "10b")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def write(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write("\n".join(lines) + end)


def lines_of(i):
    odd = ["", " padded ", "carriage\r", "a b\x85c\x0bd", "x" * 3000, "", "日本語,🙂", GOOD.format(i)]
    return ["Path,Replication", *[GOOD.format(f"{i}-{n % 40}") for n in range(i * 37)], *odd, *odd]


def numbered(df):
    return sorted((r["dump_file"], r["line_no"], r["line"]) for r in df.collect())


def test_lines_are_numbered_across_blocks(spark, scratch, small_blocks):
    names = [f"fsimage_{i}" for i in range(6)]
    for i, name in enumerate(names):
        write(scratch, name, lines_of(i), end="\n" if i % 2 else "")
    found = read_dump_files(spark, scratch, names)
    assert numbered(found) == sorted((name, n, line) for i, name in enumerate(names) for n, line in enumerate(lines_of(i), 1))
    assert found.rdd.getNumPartitions() > 6
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_each_dump_is_loaded_once(spark, scratch):
    folder, history = f"{scratch}/images", f"{scratch}/history"
    assert load_dump_files(spark, folder, history).count() == 0
    write(folder, "fsimage_2", lines_of(2))
    for name in ("fsimage_2.md5", "fsimage.ckpt_3", "other", "fsimage_x"):
        write(folder, name, ["text"])
    write(folder, "fsimage_4", [], end="")
    assert complete_dump_files(spark, folder) == ["fsimage_2"]
    load_dump_files(spark, folder, history)
    write(folder, "fsimage_1", lines_of(1))
    # What is loaded stays, even when its file changes or goes.
    write(folder, "fsimage_2", ["changed"])
    both = load_dump_files(spark, folder, history)
    stored = sorted(os.listdir(history))
    again = load_dump_files(spark, folder, history)
    assert sorted(os.listdir(history)) == stored
    assert sorted(map(repr, again.collect())) == sorted(map(repr, both.collect()))
    bad = {(r["dump_file"], r["line_no"]): r["line"] for r in both.where("status = 'bad'").collect()}
    expected = {(f"fsimage_{i}", n): line for i in (1, 2) for n, line in enumerate(lines_of(i), 1) if not line.startswith(("/a/", "Path"))}
    assert bad == expected
    assert {r["dump_file"] for r in read_dump_history(spark, history, ["fsimage_1"]).select("dump_file").collect()} == {"fsimage_1"}


def test_a_stopped_load_is_repeated(spark, scratch):
    folder, history = f"{scratch}/images", f"{scratch}/history"
    write(folder, "fsimage_1", lines_of(1))
    expected = load_dump_files(spark, folder, history).count()
    (load,) = os.listdir(history)
    os.remove(f"{history}/{load}/_SUCCESS")
    assert load_dump_files(spark, folder, history).count() == expected == len(lines_of(1))
