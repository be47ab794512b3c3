"""Copies of the catalog tables, written only where the caller says.

Reading the live metastore over JDBC is Spark's own ``read.jdbc``; split
the large tables (``SDS``, ``PARTITIONS``) on their id column so several
tasks read them. This module covers the copy: each table is written whole
into a namespace the caller names, replacing only earlier copies there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def metastore_snapshot(
    spark: SparkSession, tables: dict[str, DataFrame], namespace: str, location: str | None = None
) -> DataFrame:
    """Copy every table whole into ``namespace`` and report rows now in each copy.

    With ``location`` the copies are stored under ``location/<name>``
    (e.g. the cluster's shared work folder); otherwise in the warehouse.
    Returns (table_name, row_count), counted from the copies.
    """
    where = f" LOCATION '{location.rstrip('/')}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{where}")
    counts = []
    for name, df in tables.items():
        target = f"{quote(namespace)}.{quote(name.lower())}"
        writer = df.write.mode("overwrite").format("parquet")
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{name.lower()}")
        writer.saveAsTable(target)
        counts.append(
            spark.table(target).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name.lower()).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


def jdbc_table(spark: SparkSession, url: str, table: str, id_column: str, lower: int, upper: int, partitions: int,
               properties: dict | None = None) -> DataFrame:
    """Read a large metastore table over JDBC in ``partitions`` ranges of ``id_column``."""
    return spark.read.jdbc(url, table, column=id_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Run a read-only catalog query in the database and return its rows as a DataFrame.

    Bound values belong in Spark filters on the result (``.where(...)``),
    which the JDBC source pushes into the statement's WHERE clause, rather
    than in the query text.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               properties: dict | None = None) -> None:
    """Bulk-write rows to a database table; each task commits its rows in one transaction."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .mode(mode)
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
