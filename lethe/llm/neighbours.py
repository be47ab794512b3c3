"""Walking a table in key order, each row with the one after it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.session import ship_package


def map_with_next(docs: DataFrame, compute: Callable[[str, str], tuple], schema: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and what ``compute(text, next_text)`` returns, one row per row of ``docs``.

    Rows follow each other by key, then text; nulls come first and a null text
    is empty; after the last row comes the first. The table is cut into ranges
    of about equal row counts, and each range is sent once, with a copy of the
    first row of the range after it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cuts = sorted(set(rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts)))
    bounds = F.array(*[F.lit(int(c)) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    rows = rows.withColumn("part", F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("key"))), F.lit(0)))
    # One row per range: where a range begins, and the range whose last row needs that beginning.
    firsts = sorted(rows.groupBy("part").agg(F.min("key").alias("key"), F.max(F.col("key").isNull()).alias("none")).collect())
    if not firsts:
        return spark.createDataFrame([], f"{key} {rows.schema['key'].dataType.simpleString()}, {schema}")
    begins = [(None if f.none else f.key, firsts[i - 1].part) for i, f in enumerate(firsts)]
    begins = spark.createDataFrame(begins, f"begin {rows.schema['key'].dataType.simpleString()}, before int")
    own = F.struct("part", F.lit(False).alias("copy"))
    copy = F.struct(F.col("before").alias("part"), F.lit(True).alias("copy"))
    sent = rows.join(F.broadcast(begins), F.col("key").eqNullSafe(F.col("begin")) & F.col("before").isNotNull(), "left")
    sent = sent.select("key", "text", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("to"))
    sent = sent.select("key", "text", "to.part", "to.copy").repartitionById(parts, F.col("part")).sortWithinPartitions("part", "copy", "key", "text")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            keys, found = [], []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last is not None and not last[3] and last[2] == row[2]:
                    keys.append(last[0])
                    found.append(compute(last[1], row[1]))
                last = row
            if keys:
                columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, target[0].type), *(pa.array(c, f.type) for c, f in zip(columns, target[1:], strict=True))], schema=pa.schema(target))

    from pyspark.sql.pandas.types import to_arrow_schema

    out = spark.createDataFrame([], f"key {rows.schema['key'].dataType.simpleString()}, {schema}").schema
    target = list(to_arrow_schema(out))
    return sent.mapInArrow(walk, out).withColumnRenamed("key", key)
