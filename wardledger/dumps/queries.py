"""Named queries over the backup folders of many sites, stored as ``backup_files`` and ``dump_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.dumps import catalog, definitions, history, salvage, sites, verify
from wardledger.operators.reshape import union_all
from wardledger.schemas import BILLING_SCHEMAS
from wardledger.settings import DEFAULT_SETTINGS, ReportSettings
from wardledger.sources.datasets import store_table
from wardledger.sources.scratch import new_folder
from wardledger.sources.tables import (
    read_backup_tables,
    read_billing_tables,
    read_table,
)


def list_snapshots(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each site's dumps with their weekday slot and age, including sites with no dumps."""
    return catalog.list_snapshots(
        read_table(spark, data_dir, "backup_files"), settings.today
    )


def pick_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's dump by name, by time and by latest complete dump, and report its staleness."""
    return catalog.select_snapshots(*read_backup_tables(spark, data_dir))


def verify_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dump as empty, truncated, missing a table, damaged or restorable."""
    return verify.verify_dumps(*read_backup_tables(spark, data_dir))


def dump_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, dropped, retyped or reordered between a site's consecutive dumps."""
    return definitions.detect_schema_drift(*read_backup_tables(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows inserted, deleted or updated in each table between a site's consecutive dumps."""
    return history.snapshot_diff(*read_backup_tables(spark, data_dir))


def tariff_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and store every site's price history from its dumps."""
    versions = history.tariff_history(*read_backup_tables(spark, data_dir))
    return store_table(
        versions, "tariff_history", output_dir or new_folder(spark, "tariffs")
    )


def withdrawn_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments deleted, voided or reduced after appearing in a dump, per site and cashier."""
    return history.withdrawn_payments(*read_backup_tables(spark, data_dir))


def backup_coverage(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each site's missed nightly backups in the past week and the hours of billing data at risk."""
    return sites.backup_coverage(*read_backup_tables(spark, data_dir), settings)


def site_collection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what sites bill, collect, waive and void, using their latest dumps."""
    return sites.site_collection_rates(*read_backup_tables(spark, data_dir))


def site_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's minimum, median and maximum price, and its cheapest and most expensive site."""
    return sites.site_price_spread(*read_backup_tables(spark, data_dir))


def revenue_restatements(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find closed days whose revenue changed between a site's consecutive dumps."""
    return history.revenue_restatements(*read_backup_tables(spark, data_dir), settings)


def stale_dump_revenue_gap(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the error in each site's daily revenue when its dump is selected by name instead of time."""
    return history.stale_dump_revenue_gap(
        *read_backup_tables(spark, data_dir), settings
    )


def salvage_site_databases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each site's latest recoverable tables, backfilling damaged dumps from earlier ones."""
    folder = output_dir or new_folder(spark, "salvage")
    return salvage.salvaged_tuples(
        salvage.salvage_sites(*read_backup_tables(spark, data_dir), folder)
    )
