"""Service usage, revenue and reconciliation against tariffs.

An order line counts once per non-voided tariff of its service, because the billed tariff is not
recorded. To avoid join fan-out, lines are pre-aggregated per service and the sums are multiplied
by tariff weights, which gives the same results from a join of two small tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, year

from wardledger.functions.billing import debtor_id, is_live, money_sum
from wardledger.functions.periods import month_name, period_start
from wardledger.operators.totals import sum_by, with_total_row
from wardledger.reports.weights import (
    WEIGHT,
    weighted,
    weighted_services,
    weighted_tariffs,
)
from wardledger.sources.tables import BillingTables, collation_keys

MONTHLY_USAGE = "monthly_usage"
TOTALLED_COLUMNS = (
    "total_amount_paid",
    "expected_total_amount_paid",
    "patients_with_balance",
    "total_amount_overdue",
)


def service_usage(tables: BillingTables, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``order_lines``, ``quantity`` and ``amount_paid`` of non-voided lines per ``service_id``."""
    return (
        tables["order_entries"]
        .filter(is_live())
        .groupBy(tables.by("service_id"))
        .agg(
            count("*").alias("order_lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount_paid").alias("amount_paid"),
            *extra_aggs,
        )
    )


def _usage_totals() -> list[Column]:
    return [
        F.sum(weighted("quantity")).alias("total_quantity"),
        money_sum(weighted("amount_paid")).alias("total_amount_paid"),
    ]


def reconcile(
    usage_df: DataFrame,
    tables: BillingTables,
    group_keys: Sequence[str],
    price_type: str | None = None,
) -> DataFrame:
    """Reconcile per-service usage (``quantity``, ``amount_paid``, ``debtors``) against non-voided tariffs.

    The overdue amount is the amount expected at current tariffs minus the amount paid, and can be negative.
    """
    return (
        usage_df.join(weighted_tariffs(tables, price_type), tables.by("service_id"))
        .groupBy(tables.by(*group_keys))
        .agg(
            F.sum(WEIGHT).alias("live_tariffs"),
            *_usage_totals(),
            money_sum(weighted("quantity") * col("price")).alias(
                "expected_total_amount_paid"
            ),
            F.max("debtors").alias("patients_with_balance"),
        )
        .withColumn(
            "total_amount_overdue",
            col("expected_total_amount_paid") - col("total_amount_paid"),
        )
    )


def _usage_with_debtors(tables: BillingTables) -> DataFrame:
    return service_usage(tables, count_distinct(debtor_id()).alias("debtors"))


def service_reconciliation(
    tables: BillingTables, price_type: str | None = None
) -> DataFrame:
    """Return the quantity, the paid, expected and overdue amounts, and the debtor count per service.

    Pass ``price_type`` to prevent multiple price types from inflating the totals.
    """
    group_keys = ["service_id", "service_name"]
    return reconcile(_usage_with_debtors(tables), tables, group_keys, price_type).drop(
        "live_tariffs"
    )


def reconciliation_totals(tables: BillingTables) -> DataFrame:
    """Return `service_reconciliation` with a total row, which counts each debtor once per service."""
    return with_total_row(
        service_reconciliation(tables),
        tables,
        {name: name for name in TOTALLED_COLUMNS},
    )


def reconciliation_by_price_type(tables: BillingTables) -> DataFrame:
    """Reconcile each service separately for each price type."""
    return reconcile(_usage_with_debtors(tables), tables, ["service_id", "price_type"])


def monthly_usage(tables: BillingTables) -> DataFrame:
    """Return ``order_lines``, ``quantity`` and ``amount_paid`` to sum by service and ``month_start``."""

    def select_line_usage() -> DataFrame:
        month = period_start("order_date", "month").alias("month_start")
        line_count = lit(1).alias("order_lines")
        non_voided_df = tables["order_entries"].filter(is_live())
        return non_voided_df.select(
            tables.by("service_id", month, line_count, "quantity", "amount_paid")
        )

    return tables.summed(MONTHLY_USAGE, select_line_usage)


def popular_services(tables: BillingTables) -> DataFrame:
    """Return quantity and amount paid per service name, repeated for each of its non-voided tariffs."""
    output_columns = [
        "service_name",
        "total_quantity",
        "total_amount_paid",
        "service_price",
        "price_type",
    ]
    usage_df = sum_by(
        monthly_usage(tables).drop("month_start"), tables.by("service_id")
    )
    joined_df = usage_df.join(weighted_tariffs(tables), tables.by("service_id"))
    totals_df = tables.grouped(
        joined_df,
        ["service_name", "price", "price_type"],
        ["service_name", "price_type"],
        *_usage_totals(),
    )
    return totals_df.withColumnRenamed("price", "service_price").select(
        tables.by(*output_columns)
    )


def monthly_lines(tables: BillingTables) -> DataFrame:
    """Count non-voided ``order_lines`` per ``service_name`` and ``month_start`` (null for undated lines)."""
    usage_df = sum_by(monthly_usage(tables), tables.by("service_id", "month_start"))
    joined_df = usage_df.join(weighted_services(tables), tables.by("service_id"))
    line_count = F.sum(weighted("order_lines")).alias("order_lines")
    return tables.grouped(
        joined_df, ["service_name", "month_start"], ["service_name"], line_count
    )


def monthly_service_usage(tables: BillingTables) -> DataFrame:
    """Count non-voided order lines (not their quantity) per service name, year and month name."""
    return monthly_lines(tables).select(
        *tables.by("service_name"),
        year("month_start").alias("year"),
        month_name("month_start").alias("month"),
        col("order_lines").alias("services_used_per_month"),
    )


def service_usage_ignoring_case(
    tables: BillingTables, collation: str = "UNICODE_CI_AI"
) -> DataFrame:
    """Aggregate usage by service name, ignoring case and accents; keep the spelling that sorts first."""
    return (
        service_usage(tables)
        .join(weighted_services(tables), tables.by("service_id"))
        .groupBy(tables.by(*collation_keys("service_name", collation)))
        .agg(
            F.min("service_name").alias("service_name"),
            count_distinct("service_name").alias("spellings"),
            F.sum(weighted("order_lines")).alias("order_lines"),
            *_usage_totals(),
        )
        .drop("_service_name_letters", "_service_name_others")
    )
