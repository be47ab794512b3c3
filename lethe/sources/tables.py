"""Reading the stored tables the jobs work on.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder
the caller gives. The catalog copy is bundled as :class:`Catalog` so plan
functions take DataFrames, not paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CATALOG_TABLES = (
    "hms_dbs",
    "hms_tbls",
    "hms_sds",
    "hms_partition_keys",
    "hms_partitions",
    "hms_partition_key_vals",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file system inventory (one row per file or directory, text times)."""
    return read_table(spark, tables_dir, "fsimage")


@dataclass(frozen=True)
class Catalog:
    """The six metastore tables as DataFrames."""

    dbs: DataFrame
    tbls: DataFrame
    sds: DataFrame
    partition_keys: DataFrame
    partitions: DataFrame
    partition_key_vals: DataFrame


def read_catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    """Read the catalog copy stored as ``hms_*`` tables in ``tables_dir``."""
    return Catalog(*(read_table(spark, tables_dir, name) for name in CATALOG_TABLES))
