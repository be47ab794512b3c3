"""Merging given lists of files, each in its own order and with its own separator.

The work has two steps. First every merged file is written in full under a
temporary name next to its target, so all merges read the files as they were;
then each is renamed to its target. Files are copied in chunks, so neither a
long list nor a large file is held in memory.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lethe.actions.storage import Client, Tree
from lethe.session import ship_package

STAGED_SCHEMA = "target string, staged string, file_count bigint, bytes bigint"


def _stage(client: Client, target: str, separator: str, files: list[str | None]) -> tuple:
    """Write one merged file under a temporary name; no name and no counts if a file is missing."""
    sources = [f for f in files if f != target]
    # Checked in pieces, so a merge that can't succeed writes nothing.
    for at in range(0, len(sources), 1000):
        some = sources[at : at + 1000]
        if None in some or any(not info.is_file for info in client.info(some)):
            return target, None, None, None
    staged = posixpath.join(posixpath.dirname(target), f".merge-{uuid.uuid4().hex}")
    client.fs.create_dir(posixpath.dirname(client.real(target)), recursive=True)
    size, between = 0, separator.encode("utf-8")
    with client.fs.open_output_stream(client.real(staged), compression=None) as out:
        for i, source in enumerate(sources):
            if i:
                out.write(between)
                size += len(between)
            for chunk in client.chunks(source):
                out.write(chunk)
                size += len(chunk)
    return target, staged, len(sources), size


def merge_file_lists(spark: SparkSession, lists: DataFrame, tree: Tree, out_dir: str) -> DataFrame:
    """Merge the ``files`` of each row into one file at ``target``, ``separator`` between neighbours.

    A target in its own list is left out. An existing file at the target is
    replaced. A null entry or one without a file fails that merge alone, which
    leaves the target as it was. Targets must be distinct. Returns target,
    merged, file_count and bytes, the last two NULL for a failed merge.
    """
    ship_package(spark)
    n = spark.sparkContext.defaultParallelism

    def stage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = Client(tree)
        for b in batches:
            for target, separator, files in zip(b["target"], b["separator"], b["files"], strict=True):
                yield pd.DataFrame([_stage(client, target, separator, list(files))], columns=["target", "staged", "file_count", "bytes"]).astype({"file_count": "Int64", "bytes": "Int64"})

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = Client(tree)
        for b in batches:
            for target, staged in zip(b["target"], b["staged"], strict=True):
                # A task that runs again finds its earlier renames done.
                if staged is not None and client.exists(staged):
                    client.fs.move(client.real(staged), client.real(target))
            yield b.assign(merged=b["staged"].notna())[["target", "merged", "file_count", "bytes"]].astype({"file_count": "Int64", "bytes": "Int64"})

    base = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}"
    lists.select("target", "separator", "files").repartition(n).mapInPandas(stage, STAGED_SCHEMA).write.parquet(f"{base}/staged")
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{base}/staged")
    staged.mapInPandas(publish, "target string, merged boolean, file_count bigint, bytes bigint").write.parquet(f"{base}/merged")
    return spark.read.parquet(f"{base}/merged")


def with_content(merged: DataFrame, tree: Tree) -> DataFrame:
    """Add ``content``, the UTF-8 text of each merged file; NULL where the merge failed."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = Client(tree)
        for b in batches:
            for i in range(len(b)):
                row = b.iloc[i : i + 1]
                text = client.read_bytes(row["target"].iloc[0]).decode("utf-8") if row["merged"].iloc[0] else None
                yield row.assign(content=[text]).astype({"file_count": "Int64", "bytes": "Int64"})

    return merged.mapInPandas(read, "target string, merged boolean, file_count bigint, bytes bigint, content string")
