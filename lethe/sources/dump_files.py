"""Reading inventory dumps from their text files, and keeping all of them in a stored history.

Spark cuts large files into blocks that tasks read side by side. Lines are
numbered through all the same: each block's lines are counted first, and the
lines of the blocks before it are added to a line's place in its own block.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lethe.session import finished_folders, work_dir
from lethe.sources.inventory import DUMP_NAME_REGEX, parse_dump_lines

LINE_SCHEMA = "dump_file string, line_no bigint, line string"


def _entries(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Name and size of all that lies directly in a folder, by name; nothing if it is missing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted((s.getPath().getName(), s.getLen()) for s in fs.listStatus(path)) if fs.exists(path) else []


def complete_dump_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete dumps in an image folder; checksums, dumps still being written and empty files are left out."""
    return [name for name, size in _entries(spark, folder) if re.fullmatch(DUMP_NAME_REGEX, name) and size]


def read_dump_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The lines of text dumps: ``dump_file``, ``line_no`` (from 1, through the whole file) and ``line``.

    Only a line feed ends a line; nothing is trimmed. The result can be given
    to every function that takes dump lines.
    """
    if not names:
        return spark.createDataFrame([], LINE_SCHEMA)
    lines = spark.read.option("lineSep", "\n").text([f"{folder.rstrip('/')}/{n}" for n in names])
    # A task reads whole blocks, one after the other, so a block's lines have neighbouring ids.
    lines = lines.select(
        F.col("_metadata.file_name").alias("dump_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("dump_file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("dump_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("dump_file", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    # Stored, so that its size is known and the lines needn't be shuffled to meet it.
    stored = f"{work_dir(spark)}/dump-blocks-{uuid.uuid4().hex}"
    blocks.write.parquet(stored)
    numbered = lines.join(spark.read.schema(blocks.schema).parquet(stored), ["dump_file", "block"])
    return numbered.select("dump_file", (F.col("id") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def _stored_dumps(spark: SparkSession, history_dir: str) -> dict[str, str]:
    """The folder that holds each loaded dump; of a dump that two loads took at once, the first load's counts."""
    base, found = history_dir.rstrip("/"), {}
    for load in finished_folders(spark, base):
        for name, _ in _entries(spark, f"{base}/{load}"):
            if name.startswith("dump="):
                found.setdefault(name.removeprefix("dump="), f"{base}/{load}/{name}")
    return found


def read_dump_history(spark: SparkSession, history_dir: str, names: list[str] | None = None) -> DataFrame:
    """All parsed lines of the stored dumps, or of those named; other dumps' files aren't opened.

    The columns are those of :func:`parse_dump_lines`; ``line`` is kept for bad lines alone.
    """
    schema = parse_dump_lines(spark.createDataFrame([], LINE_SCHEMA)).schema
    stored = _stored_dumps(spark, history_dir)
    folders = [folder for name, folder in stored.items() if names is None or name in names]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def load_dump_files(spark: SparkSession, folder: str, history_dir: str) -> DataFrame:
    """Add the complete dumps in ``folder`` that the history lacks, parsed, and return the whole history.

    Each dump is loaded once. All new dumps are read in one job and land in one
    new folder, which counts once its write has ended, so a stopped load is
    simply run again. Without new dumps nothing is written.
    """
    known = _stored_dumps(spark, history_dir)
    new = [name for name in complete_dump_files(spark, folder) if name not in known]
    if new:
        parsed = parse_dump_lines(read_dump_files(spark, folder, new))
        rows = parsed.withColumns({"line": F.when(F.col("status") == "bad", F.col("line")), "dump": F.col("dump_file")})
        number = len(finished_folders(spark, history_dir.rstrip("/")))
        rows.write.partitionBy("dump").parquet(f"{history_dir.rstrip('/')}/load-{number:09d}-{uuid.uuid4().hex}")
    return read_dump_history(spark, history_dir)
