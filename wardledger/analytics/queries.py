"""Named analytics queries over a directory of billing tables."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.analytics import accounts, bundles, marts, sketches, trends, visits
from wardledger.settings import DEFAULT_SETTINGS, ReportSettings
from wardledger.sources.datasets import store_table
from wardledger.sources.scratch import new_folder
from wardledger.sources.tables import read_billing_tables, read_table


def patient_summary(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per patient with age, age bands and lifetime billing and payment metrics."""
    return accounts.patient_summary(read_billing_tables(spark, data_dir), settings)


def patient_arrears_ageing(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each debtor's outstanding balance by ageing bucket."""
    return accounts.arrears_ageing(
        read_table(spark, data_dir, "order_entries"), settings
    )


def patient_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's account statement, with the running balance at each order timestamp."""
    return accounts.running_balance(read_table(spark, data_dir, "order_entries"))


def top_debtors_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patients by amount owed for each service."""
    return accounts.top_debtors(read_billing_tables(spark, data_dir))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize order lines and receipts into visits, splitting on gaps of more than six hours."""
    tables = read_billing_tables(spark, data_dir)
    return visits.visit_sessions(tables["order_entries"], tables["receipts"])


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's visits into 30-day episodes, each starting at its first visit."""
    return visits.care_episodes(read_table(spark, data_dir, "receipts"))


def return_intervals(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the days between a patient's visits, by child/adult age band and gender."""
    return visits.return_intervals(read_billing_tables(spark, data_dir), settings)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort of new patients in each later month."""
    tables = read_billing_tables(spark, data_dir)
    return visits.retention_cohorts(tables["patient"], tables["receipts"])


def order_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each non-voided order line to the receipt that most likely settled it, if any."""
    tables = read_billing_tables(spark, data_dir)
    return visits.match_receipts(tables["order_entries"], tables["receipts"])


def frequent_service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of services frequently billed to the same patient on the same day."""
    return bundles.frequent_service_bundles(
        read_table(spark, data_dir, "order_entries")
    )


def registration_counts_backfill(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill registration counts as of each date in the past year."""
    return trends.registration_counts_backfill(
        read_table(spark, data_dir, "patient"), settings
    )


def returning_patients_backfill(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill active and returning patient counts for the report window of each date in the past year."""
    return trends.returning_patients_backfill(
        read_table(spark, data_dir, "receipts"), settings
    )


def daily_trend_calendar(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily visits and billing for the past year, with 7-day totals and week-over-week changes."""
    return trends.daily_trend_calendar(read_billing_tables(spark, data_dir), settings)


def monthly_service_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's monthly usage rank, with month-over-month and year-over-year comparisons."""
    return trends.monthly_service_growth(read_billing_tables(spark, data_dir))


def payer_segment_transitions(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count patient transitions between payer segments in consecutive months."""
    return trends.payer_segment_transitions(
        read_table(spark, data_dir, "order_entries"), settings
    )


def billing_fact_table(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write non-voided order lines to a denormalized fact table partitioned by month, and return it."""
    target_dir = output_dir or new_folder(spark, "facts")
    return marts.write_billing_facts(
        read_billing_tables(spark, data_dir), settings, target_dir
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate billing and distinct patients by year, service, age band and gender, with all subtotals."""
    return marts.revenue_cube(read_billing_tables(spark, data_dir), settings)


def cashier_daily_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, paid and voided totals per cashier and day."""
    return marts.cashier_daily_takings(read_table(spark, data_dir, "order_entries"))


def hourly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line volume and active cashiers per weekday and hour, for shift planning."""
    return marts.hourly_workload(read_table(spark, data_dir, "order_entries"))


def approx_patients_per_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write patient sketches per service and month, and estimate distinct patients and debtors from them."""
    monthly_sketches = sketches.patient_sketches(
        read_table(spark, data_dir, "order_entries")
    )
    stored = store_table(
        monthly_sketches,
        "patient_sketches",
        output_dir or new_folder(spark, "sketches"),
    )
    return sketches.estimate_patients(stored)


def approx_visit_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 visit cost for each month."""
    return sketches.visit_cost_quantiles(read_table(spark, data_dir, "order_entries"))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter patient IDs, such as walk-in accounts, that skew per-patient metrics."""
    return sketches.heavy_accounts(read_table(spark, data_dir, "order_entries"))
