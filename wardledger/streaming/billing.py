"""Billing metrics computed from the stream of order lines."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardledger.functions.billing import (
    is_live,
    is_underpaid,
    money_total,
    payer_segment,
    zero_if_null,
)
from wardledger.operators.ordered import merge_spans, time_spans
from wardledger.operators.reshape import union_all
from wardledger.operators.skew import deduplicate_stream
from wardledger.reports.revenue import billed_per_day
from wardledger.reports.services import reconcile
from wardledger.schemas import MONEY_TOTAL
from wardledger.settings import ReportSettings
from wardledger.sources.tables import BillingTables
from wardledger.sources.upserts import month_partition
from wardledger.streaming.runtime import LiveTable, StreamJob


def daily_revenue(
    order_entries: DataFrame, settings: ReportSettings, job: StreamJob
) -> LiveTable:
    """Maintain order line counts and billed totals per entry date for the configured cashiers."""
    # State is one row per day regardless of data volume, so a few state store partitions are enough.
    job = replace(job, state_partitions=job.state_partitions or 8)
    return job.upsert(
        billed_per_day(order_entries, settings), "daily_revenue", ["transaction_date"]
    )


def patient_accounts(
    order_entries: DataFrame, settings: ReportSettings, job: StreamJob
) -> LiveTable:
    """Maintain each patient's active line count, outstanding balance, last order date and payer segment."""
    accounts_df = (
        order_entries.filter(is_live() & col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            count("*").alias("order_lines"),
            (money_total("full_price") - money_total("amount_paid")).alias("balance"),
            F.max("order_date").alias("last_order_date"),
            payer_segment(settings.paying_threshold).alias("segment"),
        )
    )
    return job.upsert(accounts_df, "patient_accounts", ["patient_id"])


def service_reconciliation(
    order_entries: DataFrame, tables: BillingTables, job: StreamJob
) -> LiveTable:
    """Reconcile order lines per service against the static services and tariffs in ``tables``.

    Structured Streaming does not support distinct counts. To count debtors, underpaid lines are
    deduplicated by service and patient, unioned back in as marker rows, and the markers are counted.
    """
    active_df = order_entries.filter(is_live() & col("service_id").isNotNull())
    debtors_df = deduplicate_stream(
        active_df.filter(is_underpaid()).select("service_id", "patient_id").dropna()
    )
    usage_df = (
        union_all(
            [active_df.select("service_id", "quantity", "amount_paid"), debtors_df]
        )
        .groupBy("service_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("amount_paid").alias("amount_paid"),
            count("patient_id").alias("debtors"),
        )
    )
    target_table = job.table(
        order_entries.sparkSession, "service_reconciliation", ["service_id"]
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> bool:
        reconciled_df = reconcile(batch_df, tables, ["service_id", "service_name"])
        return target_table.upsert(reconciled_df.drop("live_tariffs"), label)

    return LiveTable([job.for_each_change(usage_df, upsert_batch)], target_table.read)


def cashier_shifts(
    order_entries: DataFrame, job: StreamJob, gap: timedelta = timedelta(hours=2)
) -> LiveTable:
    """Sessionize order lines into cashier shifts with totals. Inactivity longer than ``gap`` ends a shift.

    A late-arriving line can extend a stored shift or merge two. Spark's session windows need a
    watermark to emit results, so each micro-batch is instead aggregated into time spans and merged with
    its cashiers' stored shifts. Only changed shifts are upserted, and the ones they supersede are deleted.
    Stored shifts are split at month boundaries, so a batch reads only its own month partitions.
    """
    session_keys = ["cashier", "month"]
    keys = [*session_keys, "started_at"]
    target_table = job.table(
        order_entries.sparkSession, "cashier_shifts", keys, col("month")
    )
    measures = {
        "order_lines": lit(1),
        "billed": zero_if_null("full_price"),
        "paid": zero_if_null("amount_paid"),
    }

    def sessionize(spans_df: DataFrame, group_keys: list[str]) -> DataFrame:
        merged_df = merge_spans(spans_df, group_keys, gap, list(measures)).drop(
            "session_no"
        )
        return merged_df.withColumns(
            {name: col(name).cast(MONEY_TOTAL) for name in ("billed", "paid")}
        )

    def upsert_batch(batch_df: DataFrame, label: str) -> bool:
        spans_df = time_spans(batch_df, session_keys, "created_at", gap, measures)
        if target_table.step_count() == 0:
            return target_table.upsert(sessionize(spans_df, session_keys), label)
        old_df = target_table.read(matching=batch_df.select(session_keys).distinct())
        new_df = sessionize(old_df.unionByName(spans_df), session_keys)
        # A shift changes only by gaining lines, so comparing line counts per key detects every change.
        joined_df = new_df.join(
            old_df.select(*keys, col("order_lines").alias("lines_before")), keys, "full"
        )
        changes_df = joined_df.filter(
            ~col("order_lines").eqNullSafe(col("lines_before"))
        ).drop("lines_before")
        return target_table.upsert(
            changes_df, label, delete_where=col("order_lines").isNull()
        )

    valid_df = order_entries.dropna(subset=["cashier", "created_at"])
    transactions_df = valid_df.select(
        "cashier",
        month_partition("created_at").alias("month"),
        "created_at",
        "full_price",
        "amount_paid",
    )
    return LiveTable(
        [job.for_each_change(transactions_df, upsert_batch)],
        lambda: sessionize(target_table.read(), ["cashier"]),
    )
