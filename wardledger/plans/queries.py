"""Named queries that run a job end to end and return its persisted output."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.functions.periods import timestamp_ntz_literal
from wardledger.operators.reshape import union_all
from wardledger.plans.daily import DailyLocations, run_daily_chain
from wardledger.plans.order_merge import merge_dumps
from wardledger.settings import DEFAULT_SETTINGS, ReportSettings
from wardledger.sources.files import join_path
from wardledger.sources.scratch import new_folder
from wardledger.sources.tables import read_backup_tables, read_billing_tables


def merge_snapshot_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new dumps from all sites into a single persisted order table and return it."""
    return merge_dumps(
        *read_backup_tables(spark, data_dir), output_dir or new_folder(spark, "orders")
    )
