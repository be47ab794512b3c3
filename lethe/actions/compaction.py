"""Compacting directories of small text files into one file per directory.

All files are dealt out in order of directory and path, in ranges of about
equal size, so a directory with a third of all files is the work of a third of
the tasks. Each task streams its files into one numbered part per directory;
then the parts of each directory are joined, chunk by chunk. No file, part or
directory is ever held in memory.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.actions.moves import save_plan, saved_plan
from lethe.actions.storage import Client, Tree
from lethe.functions.paths import parent_dir
from lethe.session import ship_package

PART_COLUMNS = ["dir", "part", "place", "file_count", "bytes"]
MERGED_NAME = "merged.txt"


def _parts(tree: Tree, out_tree: Tree, stage: str):
    """Write the files of each directory in this task to a part of its own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, target, number = Client(tree), Client(out_tree), TaskContext.get().partitionId()
        target.fs.create_dir(target.real(stage), recursive=True)
        rows = (row for b in batches for row in zip(b["dir"], b["path"], strict=True))
        for folder, files in groupby(rows, key=lambda row: row[0]):
            place, count, size = f"{stage}/{uuid.uuid4().hex}", 0, 0
            with target.fs.open_output_stream(target.real(place), compression=None) as out:
                for _, path in files:
                    count, last = count + 1, b"\n"
                    for chunk in source.chunks(path):
                        out.write(chunk)
                        size, last = size + len(chunk), chunk[-1:]
                    if last != b"\n":
                        out.write(b"\n")
                        size += 1
            yield pd.DataFrame([(folder, number, place, count, size)], columns=PART_COLUMNS)

    return run


def _join(client: Client, folder: str, places: list[str], size: int) -> str:
    """Make one file of a directory's parts and give it its name; the path."""
    target = f"{folder}/{MERGED_NAME}"
    whole = places[0]
    if len(places) > 1:
        whole = f"{posixpath.dirname(whole)}/{uuid.uuid4().hex}"
        with client.fs.open_output_stream(client.real(whole), compression=None) as out:
            for place in places:
                for chunk in client.chunks(place):
                    out.write(chunk)
    elif not client.exists(whole) and client.info([target])[0].size == size:
        # A task that runs again finds its only part renamed.
        return target
    client.move(whole, target)
    return target


def compact_files(
    spark: SparkSession,
    files: DataFrame,
    tree: Tree,
    out_tree: Tree,
    out_dir: str,
    parallelism: int | None = None,
) -> DataFrame:
    """Merge each directory's files into ``<out_tree><dir>/merged.txt``; sources are kept.

    Non-empty files are joined in ascending path order, each followed by a
    newline unless it already ends with one; carriage returns and
    non-ASCII text are kept byte for byte. Returns dir, file_count (empty
    files included), bytes and target, the merged file's path. An existing
    merged file is replaced. What was done is saved in ``out_dir``: a run with
    the same folder goes on where the last one stopped, and reports what that
    one wrote. The hidden folder in which a stopped run gathered its parts stays.
    """
    ship_package(spark)
    n, base = parallelism or spark.sparkContext.defaultParallelism, out_dir.rstrip("/")
    if (merged := saved_plan(spark, f"{base}/merged")) is not None:
        return merged
    ordered = files.select("path").distinct().withColumn("dir", parent_dir("path")).repartitionByRange(n, "dir", "path").sortWithinPartitions("dir", "path")
    stage = f"/.merging-{uuid.uuid4().hex}"
    schema = "dir string, part int, place string, file_count bigint, bytes bigint"
    parts = save_plan(spark, ordered.mapInPandas(_parts(tree, out_tree, stage), schema), f"{base}/parts")
    # At most one part per task and directory.
    lists = parts.groupBy("dir").agg(F.sort_array(F.collect_list(F.struct("part", "place"))).alias("parts"), F.sum("file_count").alias("file_count"), F.sum("bytes").alias("bytes"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = Client(out_tree)
        for b in batches:
            targets = [_join(client, folder, list(places), size) for folder, places, size in zip(b["dir"], b["places"], b["bytes"], strict=True)]
            yield b[["dir", "file_count", "bytes"]].assign(target=targets)

    lists = lists.select("dir", F.col("parts.place").alias("places"), "file_count", "bytes").repartition(n)
    merged = save_plan(spark, lists.mapInPandas(join, "dir string, file_count bigint, bytes bigint, target string"), f"{base}/merged")
    if Client(out_tree).exists(stage):
        # Made above; it holds joined parts and what stopped tasks left.
        Client(out_tree).delete_tree(stage)
    return merged


def with_content(merged: DataFrame, tree: Tree) -> DataFrame:
    """The merged files with their text (UTF-8) as ``content`` in place of ``target``; each row holds a whole file."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = Client(tree)
        for b in batches:
            for i in range(len(b)):
                row = b.iloc[i : i + 1]
                yield row[["dir", "file_count", "bytes"]].assign(content=[client.read_bytes(row["target"].iloc[0]).decode("utf-8")])

    return merged.mapInPandas(read, "dir string, file_count bigint, bytes bigint, content string")
