"""Running counts of cleanup outcomes as log rows stream in.

Rows may arrive days late and repeated copies may arrive far apart, so a
watermark would either drop late rows or double-count copies. Instead each
micro-batch keeps only rows never stored before (a row hash anti-join
against the stored rows of the batch's runs, which partition pruning keeps
small), appends them, and recomputes the counts of just those runs. A
replayed batch finds its rows already stored and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.operators.outcomes import outcome_summary
from lethe.session import path_exists

OUTCOME_COLUMNS = (
    "run_id",
    "action",
    "target",
    "destination",
    "dbname",
    "tbl_name",
    "part_name",
    "status",
    "error",
    "event_time",
    "logged_at",
)


class OutcomeStore:
    def __init__(self, base: str):
        self.base = base.rstrip("/")
        self.rows = f"{self.base}/rows"
        self.counts = f"{self.base}/counts"


def row_hash(cols=OUTCOME_COLUMNS):
    """A stable hash of a whole row, NULLs included, used as its identity."""
    exact = [F.unix_micros(c).alias(c) if c in ("event_time", "logged_at") else F.col(c) for c in cols]
    return F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)


def _process_batch(spark: SparkSession, store: OutcomeStore):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*OUTCOME_COLUMNS).withColumn("row_id", row_hash()).dropDuplicates(["row_id"]).persist()
        try:
            runs = [r["run_id"] for r in rows.select("run_id").distinct().collect()]
            if not runs:
                return
            fresh = rows
            if path_exists(spark, f"{store.rows}/_SUCCESS"):
                stored = spark.read.parquet(store.rows).where(F.col("run_id").isin(runs)).select("row_id")
                fresh = rows.join(stored, "row_id", "left_anti")
            fresh.write.mode("append").partitionBy("run_id").parquet(store.rows)
            affected = spark.read.parquet(store.rows).where(F.col("run_id").isin(runs))
            counts = outcome_summary(affected.drop("row_id").select(*OUTCOME_COLUMNS))
            (
                counts.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("run_id")
                .parquet(store.counts)
            )
        finally:
            rows.unpersist()

    return handle


def run_outcome_stream(
    spark: SparkSession, source: DataFrame, store: OutcomeStore, checkpoint_dir: str
) -> None:
    """Process every outcome row now available in the streaming ``source`` and stop (restartable)."""
    query = (
        source.writeStream.foreachBatch(_process_batch(spark, store))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def running_counts(spark: SparkSession, store: OutcomeStore) -> DataFrame:
    """The current counts per (run_id, action, status)."""
    return spark.read.parquet(store.counts).select("run_id", "action", "status", "steps", "distinct_targets")
