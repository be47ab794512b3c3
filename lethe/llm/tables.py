"""Writing intermediate tables and giving rows of a sorted table running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lethe.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder name in the session's shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the shared work folder and read them back.

    Later uses read the files, so neither a second use nor a lost executor
    repeats the work that made them.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_total_before(df: DataFrame, order: list[str], value: Column | str, name: str, parts: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that sort before this one.

    Rows are range-partitioned and sorted on ``order``; each range adds the
    sums of the ranges before it. Only one row per range ever meets in a single
    task. Rows equal in ``order`` get distinct totals in an arbitrary, stored order.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    amount, part, row = "_amount", "_part", "_row"
    rows = store(
        df.withColumn(amount, F.expr(value) if isinstance(value, str) else value)
        .repartitionByRange(parts, *order)
        .withColumn(part, F.spark_partition_id())
        .sortWithinPartitions(*order)
        .withColumn(row, F.monotonically_increasing_id()),
        "sorted",
    )
    sums = rows.groupBy(part).agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inner = Window.partitionBy(part).orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inner", F.coalesce(F.sum(amount).over(inner), F.lit(0)))
        .join(F.broadcast(starts), part)
        .withColumn(name, (F.col("_start") + F.col("_inner")).cast("long"))
        .drop(part, row, amount, "_inner", "_start")
    )
