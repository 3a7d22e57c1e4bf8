"""Named queries that compute management report metrics from a directory of billing tables."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.reports import revenue, sections, services, visits
from wardledger.settings import DEFAULT_SETTINGS, ReportSettings
from wardledger.sources.scratch import new_folder
from wardledger.sources.tables import read_billing_tables


def registration_counts(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count non-voided patient registrations for this year, this month, this week and today."""
    return sections.REGISTRATION_COUNTS.rows(
        read_billing_tables(spark, data_dir), settings
    )


def registrations_by_age_gender(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count registrations in the report window by five-year age band and gender, youngest first."""
    return sections.REGISTRATIONS_BY_AGE_GENDER.rows(
        read_billing_tables(spark, data_dir), settings
    )


def payer_segments(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count patients in the report window with only paying lines, only free lines, or both."""
    return revenue.payer_segments(read_billing_tables(spark, data_dir), settings)


def revenue_by_age_service(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum payments by life stage and service name, largest first."""
    return sections.REVENUE_BY_AGE_SERVICE.rows(
        read_billing_tables(spark, data_dir), settings
    )


def daily_revenue(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """What the listed cashiers billed on each recent day."""
    return sections.DAILY_REVENUE.rows(read_billing_tables(spark, data_dir), settings)


def service_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected (by tariff), paid and overdue amounts and the debtor count per service."""
    return services.service_reconciliation(
        read_billing_tables(spark, data_dir)
    ).orderBy("service_id")


def reconciliation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation per service, followed by a total row."""
    return sections.RECONCILIATION_TOTALS.rows(
        read_billing_tables(spark, data_dir), DEFAULT_SETTINGS
    )


def reconciliation_by_price_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per service and price type, so multiple price types do not inflate the totals."""
    return services.reconciliation_by_price_type(read_billing_tables(spark, data_dir))


def popular_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage per service and non-voided tariff, most used first."""
    return sections.POPULAR_SERVICES.rows(
        read_billing_tables(spark, data_dir), DEFAULT_SETTINGS
    )


def monthly_service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per service name and month, latest month first."""
    return sections.MONTHLY_SERVICE_USAGE.rows(
        read_billing_tables(spark, data_dir), DEFAULT_SETTINGS
    )


def service_usage_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by service name, ignoring case and accents."""
    return services.service_usage_ignoring_case(read_billing_tables(spark, data_dir))


def returning_patient_count(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count patients with more than one numbered receipt in the report window."""
    return visits.returning_patient_count(
        read_billing_tables(spark, data_dir), settings
    )


def returning_by_age_gender(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count returning patients in the report window by age band (child or adult) and gender."""
    returning_df = visits.returning_by_age_gender(
        read_billing_tables(spark, data_dir), settings
    )
    return returning_df.orderBy("age_category", "gender")


def returning_distribution_total(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return labelled counts of returning patients in the report window, followed by a total row."""
    return sections.RETURNING_DISTRIBUTION_TOTAL.rows(
        read_billing_tables(spark, data_dir), settings
    )


def visit_frequency(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count returning patients in the report window by number of visits."""
    return visits.visit_frequency(
        read_billing_tables(spark, data_dir), settings
    ).orderBy("number_of_visits")


def visit_frequency_total(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the visit histogram, followed by the total number of patients with multiple visits."""
    return sections.VISIT_FREQUENCY_TOTAL.rows(
        read_billing_tables(spark, data_dir), settings
    )


def daily_visits(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return registrations, same-day returning patients and their sum per day in the report window."""
    return sections.DAILY_VISITS.rows(read_billing_tables(spark, data_dir), settings)
