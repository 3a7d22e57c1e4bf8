"""Incrementally maintained monthly service usage summary that handles late-arriving entries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardledger.functions.billing import is_live, money_total, zero_if_null
from wardledger.functions.periods import period_start
from wardledger.sources.scratch import materialize, temporary_folder
from wardledger.sources.upserts import UpsertTable

log = logging.getLogger(__name__)

SUMMARY_KEY = ("service_id", "month_start")


def usage_summary(spark: SparkSession, summary_dir: str) -> UpsertTable:
    """Return the table of non-voided line counts, quantity and amount paid per service and order month."""
    return UpsertTable(spark, summary_dir, SUMMARY_KEY)


def merge_load(order_entries: DataFrame, load_no: int, summary_dir: str) -> bool:
    """Merge one load of order lines into the summary. Return False if it was already applied.

    Earlier loads are never reread, and only the rows affected by this load are upserted.
    """
    spark = order_entries.sparkSession
    summary = usage_summary(spark, summary_dir)
    load_label = f"load-{load_no}"
    if summary.has_applied(load_label):
        log.info("%s is already in the summary", load_label)
        return False

    lines_df = order_entries.filter(is_live()).select(
        "service_id",
        period_start("order_date", "month").alias("month_start"),
        lit(1).alias("order_lines"),
        col("quantity").alias("total_quantity"),
        col("amount_paid").alias("total_amount_paid"),
        lit(load_no).alias("last_load"),
    )
    if summary.step_count() == 0:
        return summary.upsert(_aggregate_usage(lines_df), load_label)
    with temporary_folder(spark, "load") as temp_dir:
        increment_df = materialize(_aggregate_usage(lines_df), "increase", temp_dir)
        existing_df = summary.read(matching=increment_df.select(*SUMMARY_KEY))
        return summary.upsert(
            _aggregate_usage(existing_df.unionByName(increment_df)), load_label
        )


def _aggregate_usage(df: DataFrame) -> DataFrame:
    return df.groupBy(*SUMMARY_KEY).agg(
        F.sum("order_lines").alias("order_lines"),
        zero_if_null(F.sum("total_quantity")).alias("total_quantity"),
        money_total("total_amount_paid").alias("total_amount_paid"),
        F.max("last_load").alias("last_load"),
    )
