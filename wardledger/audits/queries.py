"""Named queries that audit a folder of billing tables."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.audits import integrity, order_lines, receipts
from wardledger.settings import DEFAULT_SETTINGS, ReportSettings
from wardledger.sources.scratch import new_folder
from wardledger.sources.tables import read_billing_tables, read_table


def quarantine_order_lines(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write valid and invalid order lines separately, and return the invalid ones with all failure reasons."""
    folder = output_dir or new_folder(spark, "quarantine")
    dataset = order_lines.quarantine_order_lines(
        read_billing_tables(spark, data_dir), settings, folder
    )
    return dataset.table("quarantined")


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines and the excess amount billed."""
    return order_lines.find_duplicate_order_lines(
        read_table(spark, data_dir, "order_entries")
    )


def unmatched_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that were reversed for a patient and service more often than they were billed."""
    return order_lines.unmatched_reversals(read_table(spark, data_dir, "order_entries"))


def off_tariff_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per service that match no live tariff, and total the over- and undercharges."""
    return order_lines.off_tariff_billing(read_billing_tables(spark, data_dir))


def late_entry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize entry lag per month and cashier, and the billed amount it shifts between months."""
    return order_lines.late_entry_profile(read_table(spark, data_dir, "order_entries"))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per relation that reports drop due to a missing patient, person, service or tariff."""
    return integrity.orphan_audit(read_billing_tables(spark, data_dir))


def reconciliation_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the services whose payments the reconciliation overcounts or omits, and by how much."""
    return integrity.reconciliation_distortion(read_billing_tables(spark, data_dir))


def receipt_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate receipt numbers and classify them as repeated, shared or reused."""
    return receipts.receipt_number_conflicts(read_table(spark, data_dir, "receipts"))


def receipt_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of serial numbers that are missing from each receipt book."""
    return receipts.receipt_sequence_gaps(read_table(spark, data_dir, "receipts"))


def linked_patient_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient accounts that are linked by shared receipt numbers."""
    return receipts.linked_patient_accounts(read_table(spark, data_dir, "receipts"))
