"""Returning patient metrics. Each receipt row counts as one visit, including duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from wardledger.functions.ages import CHILD_ADULT_BANDS, AgeBands
from wardledger.functions.billing import zero_if_null
from wardledger.functions.display import compose_label
from wardledger.functions.periods import calendar_window, day_of
from wardledger.operators.totals import sum_by, with_total_row
from wardledger.reports.weights import weighted_patients
from wardledger.settings import ReportSettings
from wardledger.sources.tables import BillingTables

WINDOW_VISITS = "window_visits"


def recent_receipts(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Return the receipts in the report window."""
    return tables["receipts"].filter(calendar_window("payment_stamp", settings))


def window_visits(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Return ``visits`` that sum to the report window's receipt count per ``day`` and ``patient_id``."""
    visit_columns = tables.by(
        day_of("payment_stamp").alias("day"), "patient_id", lit(1).alias("visits")
    )
    return tables.summed(
        WINDOW_VISITS, lambda: recent_receipts(tables, settings).select(visit_columns)
    )


def _returning_patients_in_window(
    tables: BillingTables, settings: ReportSettings, *keys: str
) -> DataFrame:
    group_keys = tables.by(*keys, "patient_id")
    return sum_by(
        window_visits(tables, settings).select(*group_keys, "visits"), group_keys
    ).filter("visits > 1")


def repeat_visitors(
    receipts_df: DataFrame, *keys: Column | str, counted: str = "*"
) -> DataFrame:
    """Return each ``patient_id``, including null, with two or more ``visits`` per ``keys``.

    Each row counts as a visit. If ``counted`` names a column, only rows where it is not null count.
    """
    visit_counts_df = receipts_df.groupBy(*keys, "patient_id").agg(
        count(counted).alias("visits")
    )
    return visit_counts_df.filter(col("visits") > 1)


def returning_patient_count(
    tables: BillingTables, settings: ReportSettings
) -> DataFrame:
    """Count patients with multiple numbered receipts in the report window; null IDs count as one patient."""
    receipts_df = recent_receipts(tables, settings)
    returning_df = repeat_visitors(
        receipts_df, *tables.site_keys, counted="receipt_number"
    )
    return tables.per_site(returning_df, count("visits").alias("returning_patients"))


def returning_by_age_gender(
    tables: BillingTables, settings: ReportSettings, bands: AgeBands = CHILD_ADULT_BANDS
) -> DataFrame:
    """Count patients with multiple receipts in the report window, by age band and gender.

    Unnumbered receipts are included. IDs without matching patient and person records are excluded.
    """
    age_category = bands.label("age").alias("age_category")
    patients_df = weighted_patients(
        tables["patient"], tables, settings.today, age_category, "gender"
    )
    returning_df = _returning_patients_in_window(tables, settings).join(
        patients_df, tables.by("patient_id")
    )
    patient_count = count_distinct("patient_id").alias("returning_patient_count")
    return tables.grouped(
        returning_df, ["age_category", "gender"], ["gender"], patient_count
    )


def returning_distribution_total(
    tables: BillingTables, settings: ReportSettings
) -> DataFrame:
    """Return `returning_by_age_gender` with a ``distribution`` label on each row, plus a total row."""
    labelled_df = returning_by_age_gender(tables, settings).select(
        *tables.by("age_category", "gender"),
        compose_label("age_category", "gender").alias("distribution"),
        col("returning_patient_count").alias("count"),
    )
    return with_total_row(labelled_df, tables, {"total_patients": "count"})


def visit_frequency(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Count patients by number of visits (two or more) in the report window.

    Receipts with a null patient ID can create a histogram bucket but do not add to its patient count.
    """
    return (
        _returning_patients_in_window(tables, settings)
        .groupBy(tables.by(col("visits").alias("number_of_visits")))
        .agg(count("patient_id").alias("number_of_patients"))
    )


def visit_frequency_total(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Return `visit_frequency` with a total row that sums the patient counts."""
    histogram_df = visit_frequency(tables, settings)
    return with_total_row(
        histogram_df, tables, {"patients_with_more_visits": "number_of_patients"}
    )


def registrations_per_day(patients_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``total_registrations`` per ``day``, including voided registrations."""
    grouped_by_day = patients_df.groupBy(*keys, day_of("date_created").alias("day"))
    return grouped_by_day.agg(count("*").alias("total_registrations"))


def returning_patients_per_day(receipts_df: DataFrame, *keys: str) -> DataFrame:
    """Count patients with multiple receipts on the same ``day`` as ``total_returning_patients``."""
    returning_df = repeat_visitors(
        receipts_df, *keys, day_of("payment_stamp").alias("day")
    )
    return returning_df.groupBy(*keys, "day").agg(
        count("patient_id").alias("total_returning_patients")
    )


def daily_visits(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Sum registrations and same-day returning patients per day in the report window.

    Days without a registration are omitted.
    """
    recent_patients_df = tables["patient"].filter(
        calendar_window("date_created", settings)
    )
    grouped_by_day = _returning_patients_in_window(tables, settings, "day").groupBy(
        tables.by("day")
    )
    returning_counts_df = grouped_by_day.agg(
        count("patient_id").alias("total_returning_patients")
    )
    return (
        registrations_per_day(recent_patients_df, *tables.site_keys)
        .join(returning_counts_df, tables.by("day"), "left")
        .withColumn(
            "total_returning_patients", zero_if_null("total_returning_patients")
        )
        .withColumn(
            "total_visits", col("total_registrations") + col("total_returning_patients")
        )
        .withColumnRenamed("day", "registration_date")
    )
