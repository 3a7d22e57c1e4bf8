"""Named streaming queries that process all available input files and return the persisted result.

When rerun with the same ``output_dir``, a query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from wardledger.settings import DEFAULT_SETTINGS, ReportSettings
from wardledger.sources.scratch import new_folder
from wardledger.sources.tables import read_billing_tables, read_table
from wardledger.streaming import backups, billing, visits
from wardledger.streaming.runtime import StreamJob, read_stream


def _create_stream_job(spark: SparkSession, output_dir: str | None) -> StreamJob:
    return StreamJob(output_dir or new_folder(spark, "stream"))


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the daily revenue billed by the configured cashiers."""
    order_entries = read_stream(spark, data_dir, "order_entries")
    return billing.daily_revenue(
        order_entries, settings, _create_stream_job(spark, output_dir)
    ).result()


def stream_patient_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each patient's outstanding balance and payer segment."""
    order_entries = read_stream(spark, data_dir, "order_entries")
    return billing.patient_accounts(
        order_entries, settings, _create_stream_job(spark, output_dir)
    ).result()


def stream_service_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the expected, paid and overdue amounts and the debtor count for each service."""
    order_entries = read_stream(spark, data_dir, "order_entries")
    billing_tables = read_billing_tables(spark, data_dir)
    return billing.service_reconciliation(
        order_entries, billing_tables, _create_stream_job(spark, output_dir)
    ).result()


def stream_cashier_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each cashier's shifts and the amount collected per shift."""
    order_entries = read_stream(spark, data_dir, "order_entries")
    return billing.cashier_shifts(
        order_entries, _create_stream_job(spark, output_dir)
    ).result()


def stream_receipt_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated receipts that have a payment timestamp."""
    return visits.ingest_receipts(
        read_stream(spark, data_dir, "receipts"), _create_stream_job(spark, output_dir)
    ).result()


def stream_daily_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily counts of registrations and same-day returning patients."""
    patients = read_stream(spark, data_dir, "patient")
    receipts = read_stream(spark, data_dir, "receipts")
    return visits.daily_visits(
        patients, receipts, _create_stream_job(spark, output_dir)
    ).result()


def stream_unreceipted_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the visits (one per patient and day) that have charges but no receipt yet."""
    order_entries = read_stream(spark, data_dir, "order_entries")
    receipts = read_stream(spark, data_dir, "receipts")
    return visits.unreceipted_visits(
        order_entries, receipts, _create_stream_job(spark, output_dir)
    ).result()


def stream_backup_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a summary of each site's dumps to date, including its latest complete dump."""
    backup_files = read_table(spark, data_dir, "backup_files")
    dump_lines = read_stream(spark, data_dir, "dump_lines")
    return backups.backup_catalog(
        backup_files, dump_lines, _create_stream_job(spark, output_dir)
    ).result()
