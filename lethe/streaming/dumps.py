"""Continuous ingest of inventory dump lines as they land.

Lines (dump_file, line_no, line) arrive as files in a landing folder, in any
order and batching. Each micro-batch parses only its own lines and appends
them, per dump, to a parsed store and a quarantine; nothing is held in
streaming state. Afterwards the newest complete dump seen so far is recorded
as the current one. The published inventory is the distinct good lines of
the current dump, so it always equals a batch ingest of the lines landed.

Progress lives in the stream's checkpoint. A micro-batch that is replayed
after a failure rewrites its own folders (keyed by batch id), so no line is
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.session import path_exists
from lethe.sources.inventory import DUMP_NAME_REGEX, INVENTORY_COLUMNS, parse_dump_lines

DUMP_LINE_SCHEMA = "dump_file string, line_no bigint, line string"


class DumpStore:
    """Folders under ``base`` holding parsed lines, quarantine and the current dump."""

    def __init__(self, base: str):
        self.base = base.rstrip("/")
        self.parsed = f"{self.base}/parsed"
        self.quarantine = f"{self.base}/quarantine"
        self.current = f"{self.base}/current"


def _process_batch(spark: SparkSession, store: DumpStore):
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("dump_file").rlike(DUMP_NAME_REGEX)).dropDuplicates(["dump_file", "line_no"])
        known = current_dump(spark, store)
        if known is not None:
            # Lines of dumps older than the current one can never be published.
            floor = int(known[len("fsimage_"):])
            lines = lines.where(F.expr("substring(dump_file, 9)").cast("decimal(38,0)") >= F.lit(floor))
        parsed = parse_dump_lines(lines).persist()
        try:
            (
                parsed.where(F.col("status") == "ok")
                .select("dump_file", *INVENTORY_COLUMNS)
                .withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("dump_file", "batch_id")
                .parquet(store.parsed)
            )
            (
                parsed.where(F.col("status") == "bad")
                .select("dump_file", "line_no", "line")
                .withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("dump_file", "batch_id")
                .parquet(store.quarantine)
            )
        finally:
            parsed.unpersist()
        # A dump's checksum file is written once the dump is whole.
        finished = batch.where(F.col("dump_file").endswith(".md5")).select(F.regexp_replace("dump_file", r"\.md5$", "").alias("dump_file"))
        newest = (
            finished.where(F.col("dump_file").rlike(DUMP_NAME_REGEX))
            .distinct()
            .withColumn("image_no", F.expr("substring(dump_file, 9)").cast("decimal(38,0)"))
            .orderBy(F.desc("image_no"))
            .first()
        )
        if newest is None:
            return
        if known is None or int(known[len("fsimage_"):]) < int(newest["dump_file"][len("fsimage_"):]):
            spark.createDataFrame([(newest["dump_file"], batch_id)], "dump_file string, batch_id bigint").coalesce(
                1
            ).write.mode("append").parquet(store.current)

    return handle


def current_dump(spark: SparkSession, store: DumpStore) -> str | None:
    """The newest complete dump recorded so far, if any."""
    if not path_exists(spark, f"{store.current}/_SUCCESS"):
        return None
    rows = spark.read.parquet(store.current).select("dump_file").distinct().collect()
    names = [r["dump_file"] for r in rows]
    return max(names, key=lambda n: int(n[len("fsimage_"):])) if names else None


def published_inventory(spark: SparkSession, store: DumpStore) -> DataFrame:
    """The current dump's good lines, each distinct line once."""
    name = current_dump(spark, store)
    if name is None:
        return spark.createDataFrame([], parse_dump_lines(spark.createDataFrame([], DUMP_LINE_SCHEMA)).select(*INVENTORY_COLUMNS).schema)
    rows = spark.read.parquet(store.parsed).where(F.col("dump_file") == name)
    return rows.select(*INVENTORY_COLUMNS).dropDuplicates()


def run_dump_stream(
    spark: SparkSession, landing_dir: str, store: DumpStore, checkpoint_dir: str, files_per_batch: int = 1
) -> None:
    """Process every dump-line file now in ``landing_dir`` and stop (restartable)."""
    stream = (
        spark.readStream.schema(DUMP_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_process_batch(spark, store))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
