"""Catalog views: tables and partitions with their databases, locations and keys.

All joins are equi-joins on catalog ids. Small dimension tables (databases)
are left to adaptive execution, which turns a join into a broadcast only
when the measured size of a side is under the broadcast threshold.
Location overlap questions ("does another object lie beneath this one?")
are answered by exploding each path into its ancestors and joining on
equality, never by a cross or theta join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.partitions import partition_clause, partition_pairs, qualified_name
from lethe.functions.paths import explode_prefixes, outside_all, parent_dir, same_cluster_path, split_location
from lethe.functions.times import day_range, is_known_text
from lethe.operators.directories import file_identities, rollup_to_ancestors
from lethe.session import materialize
from lethe.sources.tables import Catalog

VIEW_TYPE = "VIRTUAL_VIEW"


def _strip_trailing_slash(c):
    return F.regexp_replace(c, "/+$", "")


def conventional_location(table_location, part_name):
    """``table location`` without trailing '/' + '/' + ``part_name``."""
    return F.concat(_strip_trailing_slash(table_location), F.lit("/"), part_name)


def storage_locations(catalog: Catalog) -> DataFrame:
    """The location of every storage descriptor, to be joined on ``sd_id`` without a broadcast.

    There is one for each partition. Stored paths compress so well that the
    files look small enough to broadcast when their rows fill the memory.
    """
    return catalog.sds.select("sd_id", "location").hint("merge")


def table_rows(catalog: Catalog) -> DataFrame:
    """Tables joined to their database and storage descriptor (inner joins)."""
    t = catalog.tbls.select("tbl_id", "db_id", "sd_id", "tbl_name", "tbl_type")
    d = catalog.dbs.select("db_id", F.col("name").alias("dbname"))
    return t.join(d, "db_id").join(storage_locations(catalog), "sd_id")


def table_catalog(catalog: Catalog) -> DataFrame:
    """One row per table: database, type, location and ordered partition key names."""
    keys = (
        catalog.partition_keys.dropDuplicates(["tbl_id", "pkey_name"])
        .groupBy("tbl_id")
        .agg(F.sort_array(F.collect_list(F.struct("integer_idx", "pkey_name"))).alias("k"))
        .select("tbl_id", F.transform("k", lambda x: x["pkey_name"]).alias("partition_keys"))
    )
    out = table_rows(catalog).join(keys, "tbl_id", "left")
    return out.select(
        "tbl_id",
        "dbname",
        "tbl_name",
        "tbl_type",
        "location",
        F.col("partition_keys").isNotNull().alias("is_partitioned"),
        F.coalesce(F.col("partition_keys"), F.array().cast("array<string>")).alias("partition_keys"),
    )


def partition_rows(catalog: Catalog, own_sd_join: str = "inner") -> DataFrame:
    """Partitions with table, database, table location and own location."""
    p = catalog.partitions.select("part_id", "tbl_id", F.col("sd_id").alias("part_sd_id"), "part_name")
    t = table_rows(catalog).select("tbl_id", "dbname", "tbl_name", F.col("location").alias("table_location"))
    own = storage_locations(catalog).select(F.col("sd_id").alias("part_sd_id"), F.col("location").alias("own_location"))
    rows = p.join(t, "tbl_id").join(own, "part_sd_id", own_sd_join)
    return rows.withColumn(
        "part_location",
        F.coalesce(F.col("own_location"), conventional_location(F.col("table_location"), F.col("part_name"))),
    )


def _uri_normal(c):
    collapsed = F.regexp_replace(c, "(?<!:)/{2,}", "/")
    return F.regexp_replace(collapsed, "/$", "")


def partition_catalog(catalog: Catalog) -> DataFrame:
    """Every partition with its table, database and the location its data really lives at.

    ``relocated`` flags an own location that differs from the conventional
    one (table location + '/' + part_name) once repeated and trailing '/'
    in the path are ignored.
    """
    rows = partition_rows(catalog)
    conventional = conventional_location(F.col("table_location"), F.col("part_name"))
    relocated = F.coalesce(
        F.col("own_location").isNotNull() & (_uri_normal(F.col("own_location")) != _uri_normal(conventional)),
        F.col("own_location").isNotNull(),
    )
    return rows.select(
        "part_id", "dbname", "tbl_name", "part_name", "table_location", "own_location", "part_location",
        relocated.alias("relocated"),
    )


def partition_spec(partitions: DataFrame) -> DataFrame:
    """Decoded (key, value) pairs in name order and a quoted clause for each partition."""
    spec = partition_pairs("part_name")
    return partitions.select("part_id", spec.alias("spec")).select("part_id", "spec", partition_clause("spec").alias("clause"))


def location_normalise(sds: DataFrame) -> DataFrame:
    """Split each storage location into scheme, authority and a normalised path."""
    scheme, authority, path = split_location("location")
    return sds.select(
        "sd_id",
        "location",
        scheme.alias("scheme"),
        authority.alias("authority"),
        path.alias("path"),
        F.coalesce((scheme == "hdfs") & (authority == "cluster"), F.lit(False)).alias("same_cluster"),
    )


def catalog_objects(catalog: Catalog) -> DataFrame:
    """Tables (not views) and partitions with their same-cluster normalised path.

    Columns: kind, tbl_id, part_id, dbname, tbl_name, part_name, location, path.
    ``path`` is NULL for locations on other clusters or without a location.
    """
    tables = table_rows(catalog).where(F.col("tbl_type") != VIEW_TYPE).select(
        F.lit("table").alias("kind"),
        "tbl_id",
        F.lit(None).cast("bigint").alias("part_id"),
        "dbname",
        "tbl_name",
        F.lit(None).cast("string").alias("part_name"),
        "location",
    )
    parts = partition_rows(catalog).select(
        F.lit("partition").alias("kind"),
        "tbl_id",
        "part_id",
        "dbname",
        "tbl_name",
        "part_name",
        F.col("part_location").alias("location"),
    )
    return tables.unionByName(parts).withColumn("path", same_cluster_path("location"))


def object_name(kind="kind", dbname="dbname", tbl_name="tbl_name", part_name="part_name"):
    """'db.table' for tables and 'db.table/part_name' for partitions."""
    q = qualified_name(dbname, tbl_name)
    return F.when(F.col(kind) == "partition", F.concat(q, F.lit("/"), F.col(part_name))).otherwise(q)


def shared_locations(catalog: Catalog) -> DataFrame:
    """Same-cluster paths claimed by two or more tables or partitions."""
    objs = materialize(
        catalog_objects(catalog).where(F.col("path").isNotNull()).select("path", object_name().alias("name"))
    )
    counts = objs.groupBy("path").agg(F.count(F.lit(1)).alias("object_count")).where(F.col("object_count") >= 2)
    shared = objs.join(counts, "path", "left_semi")
    return shared.groupBy("path").agg(
        F.count(F.lit(1)).alias("object_count"), F.sort_array(F.collect_list("name")).alias("objects")
    )


def missing_locations(inventory: DataFrame, catalog: Catalog) -> DataFrame:
    """Same-cluster tables and partitions whose path has no inventory entry."""
    objs = catalog_objects(catalog).where(F.col("path").isNotNull())
    present = inventory.select(F.col("path")).distinct()
    return objs.join(present, "path", "left_anti").select("kind", "dbname", "tbl_name", "part_name", "location")


def _claimed_paths(catalog: Catalog) -> DataFrame:
    return materialize(catalog_objects(catalog).where(F.col("path").isNotNull()).select("path").distinct())


def orphan_directories(inventory: DataFrame, catalog: Catalog, warehouse_root: str = "/warehouse") -> DataFrame:
    """Top-most warehouse directories that no table or partition claims.

    A candidate directory is not a database location, claims nothing, lies
    beneath no claim and holds no claim beneath it.
    """
    claimed = _claimed_paths(catalog)
    db_paths = catalog.dbs.select(same_cluster_path("db_location_uri").alias("dir")).where(F.col("dir").isNotNull())
    # Directories that are a claim or have a claim beneath them.
    claim_and_up = explode_prefixes(claimed, "path", "dir").select("dir").distinct()
    dirs = inventory.where((F.col("replication") == 0) & F.col("path").startswith(warehouse_root + "/")).select(
        F.col("path").alias("dir")
    ).distinct()
    cand = dirs.join(claim_and_up, "dir", "left_anti").join(db_paths, "dir", "left_anti")
    cand = outside_all(cand, "dir", claimed, root="/")
    parents = cand.select(F.col("dir").alias("parent"))
    top = materialize(cand.join(parents, parent_dir("dir") == F.col("parent"), "left_anti"))
    stats = _rollup_stats(inventory, top)
    return top.join(stats, "dir", "left").select(
        "dir",
        F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        "last_access",
    )


def _rollup_stats(inventory: DataFrame, among: DataFrame) -> DataFrame:
    """file_count, bytes and last_access (any access text) of each directory ``dir`` of ``among``."""
    files = file_identities(inventory, F.col("replication") > 0).select(
        parent_dir("path").alias("dir"),
        "filesize",
        "accesstime",
    )
    by_dir = files.groupBy("dir").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("filesize").alias("bytes"),
        F.max("accesstime").alias("last_access"),
    )
    return rollup_to_ancestors(by_dir, ["file_count", "bytes"], ["last_access"], among=among)


def catalog_usage(inventory: DataFrame, catalog: Catalog) -> DataFrame:
    """Files, bytes, newest known read and newest write held by each table, partitions included.

    A table's paths are its location and its partitions' locations; nested
    paths of one table are reduced to the outermost so no file counts twice.
    Files are first aggregated per parent directory; only ancestors that are
    some table's path are kept before the second aggregation, so the
    roll-up never materialises statistics for unrelated directories.
    """
    objs = materialize(catalog_objects(catalog).where(F.col("path").isNotNull()).select("tbl_id", "path").distinct())
    nested = (
        explode_prefixes(objs.select("tbl_id", "path"), "path", "anc", include_self=False, root="/")
        .join(objs.select("tbl_id", F.col("path").alias("anc")), ["tbl_id", "anc"], "left_semi")
        .select("tbl_id", "path")
    )
    outer = materialize(objs.join(nested, ["tbl_id", "path"], "left_anti"))
    outer_paths = outer.select("path").distinct()
    known_access = F.when(is_known_text("accesstime"), F.col("accesstime"))
    files = file_identities(inventory, F.col("replication") > 0).withColumn("known_access", known_access)
    stat_cols = [
        F.count(F.lit(1)).alias("file_count"),
        F.sum("filesize").alias("bytes"),
        F.max("known_access").alias("last_access"),
        F.max("modificationtime").alias("last_modified"),
    ]
    by_dir = files.groupBy(parent_dir("path").alias("dir")).agg(*stat_cols)
    beneath = (
        explode_prefixes(by_dir, "dir", "path", root="/")
        .join(outer_paths, "path", "left_semi")
        .groupBy("path")
        .agg(
            F.sum("file_count").alias("file_count"),
            F.sum("bytes").alias("bytes"),
            F.max("last_access").alias("last_access"),
            F.max("last_modified").alias("last_modified"),
        )
    )
    # The few locations that are files themselves are picked out before repeats are looked for.
    single = file_identities(inventory.join(outer_paths, "path", "left_semi"), F.col("replication") > 0)
    exact = single.withColumn("known_access", known_access).groupBy("path").agg(*stat_cols)
    per_path = beneath.unionByName(exact)
    usage = outer.join(per_path, "path").groupBy("tbl_id").agg(
        F.sum("file_count").alias("file_count"),
        F.sum("bytes").alias("bytes"),
        F.max("last_access").alias("last_access"),
        F.max("last_modified").alias("last_modified"),
    )
    tables = table_rows(catalog).where(F.col("tbl_type") != VIEW_TYPE).select("tbl_id", "dbname", "tbl_name")
    return tables.join(usage, "tbl_id", "left").select(
        "dbname",
        "tbl_name",
        F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        "last_access",
        "last_modified",
    )


def file_table_attribution(inventory: DataFrame, catalog: Catalog) -> DataFrame:
    """Attribute each file to the table or partition whose path is its nearest enclosing directory.

    Attribution is computed once per distinct parent directory (far fewer
    than files) and then joined back to the files.
    """
    objs = materialize(
        catalog_objects(catalog)
        .where(F.col("path").isNotNull())
        .select("kind", "dbname", "tbl_name", "part_name", F.col("path").alias("anc"))
    )
    files = inventory.where(F.col("replication") > 0).select("path").distinct().withColumn("dir", parent_dir("path"))
    dirs = files.select("dir").distinct()
    cands = explode_prefixes(dirs.select("dir"), "dir", "anc", root="/").join(objs, "anc")
    nearest_len = cands.groupBy("dir").agg(F.max(F.length("anc")).alias("len"))
    nearest = cands.join(nearest_len, "dir").where(F.length("anc") == F.col("len")).drop("len", "anc").distinct()
    return files.join(nearest, "dir").select("path", "kind", "dbname", "tbl_name", "part_name")


def partition_key_consistency(partitions: DataFrame, partition_keys: DataFrame, key_vals: DataFrame) -> DataFrame:
    """Partitions whose decoded name disagrees with their table's keys or stored values."""
    keys = (
        partition_keys.dropDuplicates(["tbl_id", "pkey_name"])
        .groupBy("tbl_id")
        .agg(F.sort_array(F.collect_list(F.struct("integer_idx", F.lower("pkey_name").alias("k")))).alias("ks"))
        .select("tbl_id", F.transform("ks", lambda x: x["k"]).alias("table_keys"))
    )
    vals = (
        key_vals.dropDuplicates(["part_id", "integer_idx"])
        .groupBy("part_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("integer_idx", "part_key_val"))).alias("vals"))
    )
    p = partitions.select("part_id", "tbl_id", partition_pairs("part_name").alias("spec"))
    j = p.join(keys, "tbl_id", "left").join(vals, "part_id", "left")
    name_keys = F.transform("spec", lambda x: F.lower(x["key"]))
    keys_differ = ~F.coalesce(name_keys == F.col("table_keys"), F.lit(False))
    value_ok = F.transform(
        "spec",
        lambda x, i: F.coalesce(x["value"] == F.try_element_at(F.col("vals"), i.cast("int")), F.lit(False)),
    )
    values_differ = F.coalesce(F.exists(value_ok, lambda ok: ~ok), F.lit(False)) | F.col("vals").isNull() & (
        F.size("spec") > 0
    )
    problem = F.when(keys_differ, "keys").when(values_differ, "values")
    return j.select("part_id", "tbl_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def partition_day_gaps(catalog: Catalog) -> DataFrame:
    """Days with no partition between a table's first and last daily ('dt') partition."""
    dated = (
        catalog.partitions.select("tbl_id", F.explode(partition_pairs("part_name")).alias("kv"))
        .where((F.col("kv.key") == "dt") & F.col("kv.value").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
        .select("tbl_id", F.try_to_date(F.col("kv.value"), "yyyy-MM-dd").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    spans = dated.groupBy("tbl_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"), F.count(F.lit(1)).alias("n"))
    days = spans.where(F.col("n") >= 2).select("tbl_id", F.explode(day_range("lo", "hi")).alias("day"))
    missing = days.join(dated, ["tbl_id", "day"], "left_anti")
    names = catalog.tbls.select("tbl_id", "db_id", "tbl_name").join(
        catalog.dbs.select("db_id", F.col("name").alias("dbname")), "db_id"
    )
    return missing.join(names, "tbl_id").select("dbname", "tbl_name", F.col("day").alias("missing_day"))
