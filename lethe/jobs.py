"""Ready-to-run jobs over a folder of stored tables.

Each job takes a session and the folder holding the ``<name>.parquet``
tables and returns a DataFrame. The default policy describes the inventory
taken at 2026-12-01 00:00 (UTC) with a three-day retention, protecting
``.jar`` and ``.xml`` files, as the regular daily cleanup runs it.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.operators import catalog as cat
from lethe.operators import directories as dirs
from lethe.operators import files, outcomes, reports
from lethe.plans import backtest, expiry_changes
from lethe.plans import options as opts
from lethe.plans import recheck
from lethe.plans import retention as plans
from lethe.plans import small_file_merges, space_target, unmanaged
from lethe.policy import RetentionPolicy, policy_from_options
from lethe.actions.moves import save_plan
from lethe.session import work_dir
from lethe.sources import exclusions, inventory as inv
from lethe.sources.metastore import metastore_snapshot as copy_catalog
from lethe.sources.tables import CATALOG_TABLES, read_catalog, read_inventory, read_table

AS_OF = datetime(2026, 12, 1, 0, 0, tzinfo=timezone.utc)
DAILY_POLICY = RetentionPolicy(as_of=AS_OF, expire_days=3, avoid_suffixes=(".jar", ".xml"))
# Databases never cleaned by the excluded-table run.
AVOIDED_DATABASES = ("tmp", "sandbox")
TARGETED_OPTION_SET = "user_homes_month"
RESTORE_RUN_ID = "run-20261120-0300"
SNAPSHOT_LABEL = "2026-12-01"
CATALOG_COPY_NAMESPACE = "lethe_catalog_copy"


def _scratch(spark: SparkSession, name: str) -> str:
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Files and directories ---------------------------------------------------------------


def file_cleanup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files nobody has read or written for three days that no protection covers."""
    return files.file_cleanup_plan(read_inventory(spark, tables_dir), DAILY_POLICY)


def file_cleanup_plan_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy file selection rules, for read-only comparison."""
    return files.file_cleanup_plan_literal(read_inventory(spark, tables_dir), DAILY_POLICY)


def targeted_file_cleanup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file plan of the stored option set for user home folders (30 days, targets and protections)."""
    options = read_table(spark, tables_dir, "clean_options").where(F.col("option_set") == TARGETED_OPTION_SET)
    row = options.first()
    policy = policy_from_options(row.asDict(), AS_OF)
    return files.file_cleanup_plan(read_inventory(spark, tables_dir), policy)


def expired_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories whose every file, at any depth, is eligible, with counts, bytes and newest read."""
    return dirs.expired_directories(read_inventory(spark, tables_dir), DAILY_POLICY)


def directory_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and newest read and write beneath every directory."""
    return dirs.directory_size_rollup(read_inventory(spark, tables_dir))


def latest_file_per_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently read file directly inside each directory."""
    return dirs.latest_file_per_dir(read_inventory(spark, tables_dir))


def top_directories_by_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty directories holding the most files directly inside them."""
    return dirs.top_directories_by_files(read_inventory(spark, tables_dir), 20)


def small_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories crowded with small files (at least 100 under 1 MiB)."""
    return dirs.small_files_report(read_inventory(spark, tables_dir))


def small_file_merge_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which files of crowded directories to merge, up to one block at a time."""
    return small_file_merges.small_file_merge_plan(read_inventory(spark, tables_dir))


def space_target_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coldest files to trash until storage is down to 80 percent, saved before any change."""
    plan = space_target.space_target_plan(read_inventory(spark, tables_dir), DAILY_POLICY)
    return save_plan(spark, plan, _scratch(spark, "space-plan"))


def unmanaged_cleanup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest moves that trash all expired files outside catalog tables, saved before any change."""
    plan = unmanaged.unmanaged_cleanup_plan(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY)
    return save_plan(spark, plan, _scratch(spark, "unmanaged-plan"))


def quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories with a quota against their name count and space use."""
    return dirs.quota_usage(read_inventory(spark, tables_dir))


def directory_expiry_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each directory would expire if nothing beneath it were touched again."""
    return dirs.directory_expiry_forecast(read_inventory(spark, tables_dir), DAILY_POLICY)


def empty_directory_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories left with nothing beneath them once the planned files are gone."""
    fs = read_inventory(spark, tables_dir)
    return dirs.empty_directory_prune(fs, files.file_cleanup_plan(fs, DAILY_POLICY))


# Reports -------------------------------------------------------------------------------


def storage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage per owner, before and after replication."""
    return reports.storage_by_owner(read_inventory(spark, tables_dir))


def inactive_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners none of whose files has been read for 90 days, with the space they hold."""
    return reports.inactive_owners(read_inventory(spark, tables_dir), AS_OF, 90)


def access_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes by how long ago they were last read."""
    return reports.access_age_histogram(read_inventory(spark, tables_dir), AS_OF)


def trash_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user's trash holds per trash checkpoint."""
    return reports.trash_usage(read_inventory(spark, tables_dir))


def file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile file size per top-level directory."""
    return reports.file_size_quantiles(read_inventory(spark, tables_dir))


def distinct_owners_by_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and distinct owners per second-level directory."""
    return reports.distinct_owners_by_tree(read_inventory(spark, tables_dir))


def time_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files last read strictly inside 2026-11-01 .. 2026-11-08."""
    begin = datetime(2026, 11, 1, tzinfo=timezone.utc)
    end = datetime(2026, 11, 8, tzinfo=timezone.utc)
    return reports.time_range_filter(read_inventory(spark, tables_dir), begin, end)


def hour_window_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files last read between 22:00 and 06:00."""
    return reports.hour_window_filter(read_inventory(spark, tables_dir), 22, 6)


def expiry_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day each file becomes eligible under a three-day retention, and days left."""
    return reports.expiry_dates(read_inventory(spark, tables_dir), 3, date(2026, 12, 1))


def parse_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed inventory times with a flag for text that can't be read."""
    return reports.parse_times(read_inventory(spark, tables_dir))


def format_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog epoch-second times rendered in the inventory's text form."""
    return reports.format_times(read_table(spark, tables_dir, "hms_tbls"))


# Catalog --------------------------------------------------------------------------------


def table_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table with its database, type, location and ordered partition keys."""
    return cat.table_catalog(read_catalog(spark, tables_dir))


def partition_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partition with the location its data really lives at."""
    return cat.partition_catalog(read_catalog(spark, tables_dir))


def partition_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded partition key/value pairs and a quoted partition clause."""
    return cat.partition_spec(read_table(spark, tables_dir, "hms_partitions"))


def location_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage locations split into scheme, authority and normalised path."""
    return cat.location_normalise(read_table(spark, tables_dir, "hms_sds"))


def shared_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths on this cluster claimed by more than one table or partition."""
    return cat.shared_locations(read_catalog(spark, tables_dir))


def missing_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and partitions on this cluster with no inventory entry at their path."""
    return cat.missing_locations(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir))


def orphan_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse directories no table or partition claims."""
    return cat.orphan_directories(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir))


def catalog_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and newest read and write held by each table."""
    return cat.catalog_usage(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir))


def file_table_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file attributed to the nearest enclosing table or partition location."""
    return cat.file_table_attribution(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir))


def partition_key_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions whose name disagrees with their table's keys or stored values."""
    c = read_catalog(spark, tables_dir)
    return cat.partition_key_consistency(c.partitions, c.partition_keys, c.partition_key_vals)


def partition_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days between a table's first and last daily partition."""
    return cat.partition_day_gaps(read_catalog(spark, tables_dir))


# Cleanup plans ----------------------------------------------------------------------------


def table_cleanup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpartitioned, unshared tables whose whole location has expired."""
    return plans.table_cleanup_plan(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY)


def partition_cleanup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unshared partitions whose own location has expired."""
    return plans.partition_cleanup_plan(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY)


def catalog_plan_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yesterday's planned tables and partitions, and whether anybody has used them since."""
    policy = DAILY_POLICY.with_options(as_of=AS_OF - timedelta(days=1))
    return recheck.catalog_plan_recheck(read_table(spark, tables_dir, "fsimage_dumps"), read_catalog(spark, tables_dir), policy)


def combined_cleanup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File, table and partition plans in one reviewable shape, saved before anything changes."""
    plan = plans.combined_cleanup_plan(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY)
    return save_plan(spark, plan, _scratch(spark, "plan"))


def exclusion_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table exclusion file as clean qualified names."""
    return exclusions.clean_exclusions(read_table(spark, tables_dir, "avoid_table_lines"))


def cleanup_plan_with_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table and partition plans with 'tmp', 'sandbox' and the listed tables withheld."""
    policy = DAILY_POLICY.with_options(avoid_databases=AVOIDED_DATABASES)
    names = exclusions.clean_exclusions(read_table(spark, tables_dir, "avoid_table_lines"))
    return plans.cleanup_plan_with_exclusions(
        read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), policy, names
    )


def table_cleanup_plan_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy table selection rules, for read-only comparison."""
    return plans.table_cleanup_plan_literal(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY)


def partition_cleanup_plan_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy partition selection rules, for read-only comparison."""
    return plans.partition_cleanup_plan_literal(
        read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY
    )


def literal_vs_safe_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that only one of the legacy and the safe selection holds."""
    return plans.literal_vs_safe_diff(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY)


def literal_plan_hazards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live, protected and unknown-time files beneath each literally selected item."""
    return plans.literal_plan_hazards(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY)


def table_drop_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DROP TABLE statement for each planned table."""
    return plans.table_drop_statements(table_cleanup_plan(spark, tables_dir))


def partition_drop_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DROP PARTITION statement for each planned partition."""
    return plans.partition_drop_statements(partition_cleanup_plan(spark, tables_dir))


def nested_target_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan items left after removing those beneath another item."""
    return plans.nested_target_reduction(combined_cleanup_plan(spark, tables_dir), DAILY_POLICY.root_uri)


def reclaimable_space_by_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned tables, partitions, files and bytes per database."""
    return plans.reclaimable_space_by_database(
        plans.catalog_cleanup_plan(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY)
    )


def owner_cleanup_notice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next run would take from each owner."""
    return plans.owner_cleanup_notice(read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), DAILY_POLICY)


def option_set_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of each stored option set."""
    return opts.option_set_validation(read_table(spark, tables_dir, "clean_options"))


def multi_option_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned files and bytes of every valid stored option set, from one scan."""
    return opts.multi_option_plan(
        read_inventory(spark, tables_dir), read_table(spark, tables_dir, "clean_options"), AS_OF
    )


def option_set_catalog_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and partitions each valid stored option set would clean, its exclusion file honoured."""

    def stored_exclusions(path: str) -> DataFrame:
        try:
            return exclusions.clean_exclusions(read_table(spark, tables_dir, "avoid_table_lines"))
        except AnalysisException as exc:
            raise exclusions.ExclusionListError(f"cannot read exclusion list {path!r}: {exc}") from exc

    options = read_table(spark, tables_dir, "clean_options")
    return opts.option_set_catalog_plan(
        read_inventory(spark, tables_dir), read_catalog(spark, tables_dir), options, AS_OF, stored_exclusions
    )


# Inventory dumps ---------------------------------------------------------------------------


def inventory_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line parsed into the inventory columns, with a status."""
    return inv.inventory_scan(read_table(spark, tables_dir, "fsimage_dumps"))


def snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest complete dump with its image number and line count."""
    return inv.snapshot_latest(read_table(spark, tables_dir, "fsimage_dumps"))


def fsimage_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest complete dump published as the typed inventory, bad lines set aside."""
    dumps = read_table(spark, tables_dir, "fsimage_dumps")
    return inv.fsimage_ingest(spark, dumps, _scratch(spark, "ingest"))


def inventory_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory published as the typed 2026-12-01 snapshot."""
    return inv.inventory_publish(spark, read_inventory(spark, tables_dir), _scratch(spark, "publish"), SNAPSHOT_LABEL)


def inventory_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A path-keyed history over all complete dumps, upserted into a stored history table."""
    # One history per table folder: a second run merges into what the first one stored.
    place = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    history = inv.write_history(spark, read_table(spark, tables_dir, "fsimage_dumps"), f"{work_dir(spark)}/history-{place}")
    return history.select(
        "path",
        F.col("first_image").cast("bigint").alias("first_image"),
        F.col("last_image").cast("bigint").alias("last_image"),
        F.coalesce("in_latest", F.lit(False)).alias("in_latest"),
        "last_access",
        "last_modified",
    )


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths added, removed, rewritten or only read between the two newest dumps."""
    return inv.snapshot_diff(read_table(spark, tables_dir, "fsimage_dumps"))


def expired_directory_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which directories newly expired, are in use again or went, from each dump to the next."""
    return expiry_changes.expired_directory_changes(spark, read_table(spark, tables_dir, "fsimage_dumps"), DAILY_POLICY, _scratch(spark, "expiry"))


def access_recording_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether successive dumps show that reads are recorded, per top-level tree."""
    return inv.access_recording_check(read_table(spark, tables_dir, "fsimage_dumps"))


def retention_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What retention periods of 3 to 90 days would have trashed a day earlier, and what of it was used since."""
    policy = DAILY_POLICY.with_options(as_of=AS_OF - timedelta(days=1))
    return backtest.retention_backtest(read_table(spark, tables_dir, "fsimage_dumps"), policy)


# Outcome log ----------------------------------------------------------------------------------


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct steps and targets per run, action and status."""
    return outcomes.outcome_summary(read_table(spark, tables_dir, "cleanup_outcomes"))


def outcome_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final status of each step of each run."""
    return outcomes.outcome_latest_status(read_table(spark, tables_dir, "cleanup_outcomes"))


def restore_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moves that undo run run-20261120-0300."""
    return outcomes.restore_plan(read_table(spark, tables_dir, "cleanup_outcomes"), RESTORE_RUN_ID)


def trash_purge_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trash run folders past their retention and not yet purged."""
    return outcomes.trash_purge_plan(read_table(spark, tables_dir, "cleanup_outcomes"), AS_OF, timedelta(minutes=360))


def purge_audit_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the folders in the trash and the log of trashed and purged data disagree."""
    listing = read_table(spark, tables_dir, "trash_listing")
    return outcomes.purge_audit_reconcile(listing, read_table(spark, tables_dir, "cleanup_outcomes"))


def metastore_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six catalog tables copied into the lethe_catalog_copy namespace, with row counts."""
    tables = {name: read_table(spark, tables_dir, name) for name in CATALOG_TABLES}
    return copy_catalog(spark, tables, CATALOG_COPY_NAMESPACE, _scratch(spark, "catalog-copy"))
