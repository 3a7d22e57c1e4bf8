"""Backup, restore, reporting and analysis of hospital billing data on Apache Spark."""

from wardledger.session import build_session
from wardledger.settings import ReportSettings
from wardledger.sources.scratch import tidy_run
from wardledger.sources.tables import BillingTables, read_billing_tables, read_table

__all__ = [
    "BillingTables",
    "ReportSettings",
    "build_session",
    "read_billing_tables",
    "read_table",
    "tidy_run",
]
