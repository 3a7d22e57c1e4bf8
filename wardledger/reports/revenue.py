"""Payer segmentation and revenue by age group and by day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardledger.functions.ages import LIFE_STAGE_BANDS, AgeBands
from wardledger.functions.billing import is_live, money_sum, payer_segment
from wardledger.functions.periods import calendar_window, day_of
from wardledger.reports.weights import weighted, weighted_patients, weighted_services
from wardledger.settings import ReportSettings
from wardledger.sources.tables import BillingTables

# Maps each result column to its row label in the payer summary, in display order.
PAYER_METRICS = {
    "total_patients": "Total Patients",
    "exclusively_paying": "Exclusively Paying Patients",
    "exclusively_non_paying": "Exclusively Non-Paying Patients",
    "both_categories": "Patients in Both Categories",
}


def payer_segments(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Count all patients in the report window, and those with only paying lines, only free lines or both.

    Voided lines are included, and lines with a null patient ID count as one patient. A patient whose
    lines are all priced between 0 and the threshold is included in the total but not in any segment.
    """
    patient_segments_df = (
        tables["order_entries"]
        .filter(calendar_window("order_date", settings))
        .groupBy(tables.by("patient_id"))
        .agg(payer_segment(settings.paying_threshold).alias("segment"))
    )

    def count_in_segment(segment: str) -> Column:
        """Count patients in a segment, using a sum so the report shows null when there are no patients."""
        return F.sum((col("segment") == segment).cast("long"))

    return tables.per_site(
        patient_segments_df,
        count("segment").alias("total_patients"),
        count_in_segment("paying").alias("exclusively_paying"),
        count_in_segment("non_paying").alias("exclusively_non_paying"),
        count_in_segment("both").alias("both_categories"),
    )


def payer_summary(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Unpivot `payer_segments` into four labelled rows of ``metric`` and ``count``."""
    labelled_df = payer_segments(tables, settings).withColumnsRenamed(PAYER_METRICS)
    return labelled_df.unpivot(
        tables.site_keys, list(PAYER_METRICS.values()), "metric", "count"
    )


def revenue_by_age_service(
    tables: BillingTables, settings: ReportSettings, bands: AgeBands = LIFE_STAGE_BANDS
) -> DataFrame:
    """Sum all-time payments on non-voided lines by service name and age group as of the report date."""
    age_group = bands.label("age").alias("age_group")
    patients_df = weighted_patients(
        tables["patient"], tables, settings.today, age_group
    )
    payments_df = (
        tables["order_entries"]
        .filter(is_live())
        .groupBy(tables.by("patient_id", "service_id"))
        .agg(F.sum("amount_paid").alias("amount_paid"))
        .join(patients_df, tables.by("patient_id"))
        .groupBy(tables.by("age_group", "service_id"))
        .agg(F.sum(weighted("amount_paid")).alias("amount_paid"))
        .join(weighted_services(tables), tables.by("service_id"))
    )
    total_paid = money_sum(weighted("amount_paid")).alias("total_amount_paid")
    return tables.grouped(
        payments_df, ["age_group", "service_name"], ["service_name"], total_paid
    )


def is_listed_cashier(settings: ReportSettings) -> Column:
    """Check whether a line's cashier exactly matches a configured one; ``08`` does not match ``8``."""
    return col("cashier").isin(*settings.cashiers)


def billed_per_day(
    order_entries: DataFrame, settings: ReportSettings, *group_keys: str
) -> DataFrame:
    """Aggregate the configured cashiers' ``order_lines`` and billed amount by creation date.

    Voided lines are included. The report calls the amount ``total_collected``, although it is the
    amount billed, not the amount paid. Supports both batch and streaming DataFrames.
    """
    return (
        order_entries.filter(
            is_listed_cashier(settings) & col("created_at").isNotNull()
        )
        .groupBy(*group_keys, day_of("created_at").alias("transaction_date"))
        .agg(
            count("*").alias("order_lines"),
            money_sum("full_price").alias("total_collected"),
        )
    )


def daily_revenue(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Return the configured cashiers' billed amount for each day in the report window with order lines."""
    recent_orders_df = tables["order_entries"].filter(
        calendar_window("created_at", settings)
    )
    return billed_per_day(recent_orders_df, settings, *tables.site_keys).drop(
        "order_lines"
    )
