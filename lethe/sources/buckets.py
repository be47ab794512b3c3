"""Tables stored in buckets by key, so that joins on the key don't move their rows.

Spark keeps the number of buckets in its catalog alone. Here it is part of the
folder's name, and the catalog gets an entry only while a table is written or
opened; the files stay where they are.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def bucketed_name(name: str, buckets: int) -> str:
    """A folder name that tells the number of buckets."""
    return f"{name}-{buckets}-buckets"


def write_bucketed(df: DataFrame, folder: str, key: str) -> DataFrame:
    """Write rows to a new folder named by :func:`bucketed_name`, one file a bucket, and open it.

    Rows are dealt out by key once; a result that already is, as of a join on
    the key with a table of as many buckets, is written as it lies.
    """
    spark, table = df.sparkSession, f"lethe_{uuid.uuid4().hex}"
    buckets = _buckets(folder)
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", folder).saveAsTable(table)
    spark.sql(f"DROP TABLE {table}")
    return open_bucketed(spark, folder, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), key)


def _buckets(folder: str) -> int:
    return int(re.fullmatch(r".*-([0-9]+)-buckets", folder.rstrip("/"))[1])


def open_bucketed(spark: SparkSession, folder: str, schema: str, key: str) -> DataFrame:
    """The rows of a table that :func:`write_bucketed` wrote; ``schema`` is a list of columns and types, as in SQL."""
    table = f"lethe_{uuid.uuid4().hex}"
    place = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {_buckets(folder)} BUCKETS LOCATION '{place}'")
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
