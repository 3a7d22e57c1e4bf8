"""Drill-down queries that each isolate one report step, reusing the report's own transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    make_dt_interval,
    year,
)

from wardledger.functions import ages, billing, display, periods
from wardledger.operators import joins, totals
from wardledger.operators.reshape import union_all, with_display_headers
from wardledger.operators.skew import lookup_join
from wardledger.reports import revenue, services, visits
from wardledger.schemas import MONEY_TOTAL
from wardledger.settings import DEFAULT_SETTINGS, ReportSettings
from wardledger.sources.tables import read_billing_tables, read_table

# Source rows for the report metrics.


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live (non-voided) order lines used by the service reports."""
    return read_table(spark, data_dir, "order_entries").filter(billing.is_live())


def calendar_window(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the receipts in the calendar window used by the visit reports."""
    return visits.recent_receipts(read_billing_tables(spark, data_dir), settings)


def rolling_window(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the registrations in the rolling window used by the age breakdown."""
    return read_table(spark, data_dir, "patient").filter(
        periods.rolling_window("date_created", settings)
    )


def since_period_start(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return live registrations since the start of the report month, including future-dated ones."""
    since_month_start = periods.since_period_start("date_created", settings, "month")
    return read_table(spark, data_dir, "patient").filter(
        billing.is_live() & since_month_start
    )


def same_day(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return live registrations created on the report date."""
    is_report_date = periods.same_day("date_created", settings)
    return read_table(spark, data_dir, "patient").filter(
        billing.is_live() & is_report_date
    )


def in_list(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return order lines for the cashiers included in the revenue trend."""
    return read_table(spark, data_dir, "order_entries").filter(
        revenue.is_listed_cashier(settings)
    )


def receipts_of_returners(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the receipts of identified patients with multiple receipts in the calendar window."""
    recent_receipts = calendar_window(spark, data_dir, settings)
    return lookup_join(
        recent_receipts, visits.repeat_visitors(recent_receipts), ["patient_id"], "semi"
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union registrations and payments, the two event types that count as visits."""
    tables = read_billing_tables(spark, data_dir)
    sources = {
        "registration": ("patient", "date_created"),
        "payment": ("receipts", "payment_stamp"),
    }
    return union_all(
        tables[table]
        .withColumnRenamed(timestamp_col, "happened_at")
        .withColumn("event", lit(event))
        for event, (table, timestamp_col) in sources.items()
    )


# Rows enriched with lookups and derived columns.


def payment_flags(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all order lines with paying, free and underpaid flags."""
    flags = billing.payment_flags(settings.paying_threshold)
    return read_table(spark, data_dir, "order_entries").withColumns(flags)


def with_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to service names, dropping lines with no matching service."""
    tables = read_billing_tables(spark, data_dir)
    return lookup_join(
        tables["order_entries"], joins.service_names(tables), ["service_id"], "inner"
    )


def with_live_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per live order line and live tariff of its service, as in the reconciliation."""
    lines = live_rows(spark, data_dir).select(
        "service_id", "patient_id", "quantity", "amount_paid"
    )
    return lookup_join(
        lines,
        joins.live_tariffs(read_billing_tables(spark, data_dir)),
        ["service_id"],
        "inner",
    )


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the expected amount and shortfall for each tariff to `with_live_tariffs`."""
    expected = (col("quantity") * col("price")).cast(MONEY_TOTAL)
    amounts = {"expected": expected, "shortfall": expected - col("amount_paid")}
    return with_live_tariffs(spark, data_dir).withColumns(amounts)


def patient_demographics(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return patients that have a matching person record, with gender and age."""
    return joins.patient_demographics(
        read_billing_tables(spark, data_dir), settings.today
    )


def with_demographics(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the live order lines used for revenue by age, with patient gender and age."""
    lines = live_rows(spark, data_dir).select(
        "patient_id", "service_id", "order_date", "amount_paid"
    )
    patients = patient_demographics(spark, data_dir, settings).drop("date_created")
    return lookup_join(lines, patients, ["patient_id"], "inner")


def age_years(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all person records with age in completed years as of the report date."""
    age = ages.age_years("birthdate", settings.today)
    return read_table(spark, data_dir, "person").withColumn("age", age)


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations with their year, month and week start dates."""
    period_starts = {
        f"{unit}_start": periods.period_start("date_created", unit)
        for unit in ("year", "month", "week")
    }
    return read_table(spark, data_dir, "patient").withColumns(period_starts)


def format_money(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return live tariffs with prices and service payments in the report's currency format."""
    tables = read_billing_tables(spark, data_dir)
    tariffs = joins.live_tariffs(tables)
    return tariffs.join(services.service_usage(tables), "service_id", "left").select(
        *tariffs.columns,
        display.format_money("price", settings.currency).alias("printed_price"),
        display.format_money("amount_paid", settings.currency).alias(
            "printed_payments"
        ),
    )


# Aggregates by patient, service and day.


def scalar_counts(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single row with total, live, paying, free and underpaid order line counts."""
    conditions = {
        "all_lines": lit(True),
        "live_lines": billing.is_live(),
        "paying_lines": billing.is_paying(settings.paying_threshold),
        "free_lines": billing.is_free(),
        "underpaid_lines": billing.is_underpaid(),
    }
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return read_table(spark, data_dir, "order_entries").agg(*counts)


def metrics_to_rows(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot `scalar_counts` into one labelled row per metric."""
    counts = scalar_counts(spark, data_dir, settings)
    return with_display_headers(counts).unpivot([], None, "metric", "count")


def conditional_sum(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count paying and free order lines per patient. These counts determine the payer segment."""
    per_patient = read_table(spark, data_dir, "order_entries").groupBy("patient_id")
    return per_patient.agg(
        count_if(billing.is_paying(settings.paying_threshold)).alias("paying_lines"),
        count_if(billing.is_free()).alias("free_lines"),
    )


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and non-null receipt numbers per patient, to show why returning-patient metrics differ."""
    per_patient = read_table(spark, data_dir, "receipts").groupBy("patient_id")
    return per_patient.agg(
        count("*").alias("receipt_rows"), count("receipt_number").alias("numbered")
    )


def repeat_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (patient, day) pairs with two or more receipts."""
    day = periods.day_of("payment_stamp").alias("day")
    return visits.repeat_visitors(read_table(spark, data_dir, "receipts"), day)


def two_level_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-day returning patients per day, including days excluded from the visit trend."""
    return visits.returning_patients_per_day(read_table(spark, data_dir, "receipts"))


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per day."""
    return visits.registrations_per_day(read_table(spark, data_dir, "patient"))


def align_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily registrations to returning-patient counts, which are null if no patient returned."""
    return grouped_count(spark, data_dir).join(
        two_level_aggregate(spark, data_dir), "day", "left"
    )


def day_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed amounts by order date and entry date, to reconcile reports that use one or the other."""
    days = [
        periods.day_of("order_date").alias("order_day"),
        periods.day_of("created_at").alias("entry_day"),
    ]
    lines = read_table(spark, data_dir, "order_entries")
    return lines.groupBy(days).agg(billing.money_sum("full_price").alias("billed"))


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live order lines, quantity and payments per service ID, before the tariff join fans out."""
    usage = services.service_usage(read_billing_tables(spark, data_dir))
    return usage.withColumn("amount_paid", col("amount_paid").cast(MONEY_TOTAL))


def zero_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live order lines per service, with 0 for the unused services that the reports omit."""
    all_services = read_table(spark, data_dir, "services")
    usage = all_services.join(grouped_sum(spark, data_dir), "service_id", "left")
    return usage.select(
        "service_id", "name", billing.zero_if_null("order_lines").alias("order_lines")
    )


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of patients with a live order line, per service."""
    per_service = live_rows(spark, data_dir).groupBy("service_id")
    return per_service.agg(count_distinct("patient_id").alias("patients"))


def conditional_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients who underpaid per service, including services without a tariff."""
    per_service = live_rows(spark, data_dir).groupBy("service_id")
    return per_service.agg(count_distinct(billing.debtor_id()).alias("debtors"))


def column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the totals row of the reconciliation."""
    tables = read_billing_tables(spark, data_dir)
    sum_cols = {name: name for name in services.TOTALLED_COLUMNS}
    return totals.column_totals(
        services.service_reconciliation(tables), tables, sum_cols
    )


def display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation with display headers, keeping amounts numeric."""
    return with_display_headers(
        services.service_reconciliation(read_billing_tables(spark, data_dir))
    )


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort `grouped_sum` by amount paid, descending."""
    return grouped_sum(spark, data_dir).orderBy(desc("amount_paid"), "service_id")


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and billed totals, grouped and sorted by raw cashier and void flag (nulls first)."""
    keys = ["cashier", "voided"]
    agg_exprs = [
        count("*").alias("order_lines"),
        billing.money_sum("full_price").alias("billed"),
    ]
    return (
        read_table(spark, data_dir, "order_entries")
        .groupBy(keys)
        .agg(*agg_exprs)
        .orderBy(keys)
    )


# Time-based aggregates.


def report_clock(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the report time, latest timestamp and future-dated row count per timestamped table."""
    tables = read_billing_tables(spark, data_dir)
    as_of = periods.timestamp_ntz_literal(settings.as_of)
    timestamp_cols = {
        "patient": "date_created",
        "order_entries": "created_at",
        "receipts": "payment_stamp",
    }
    return union_all(
        tables[table].agg(
            lit(table).alias("table_name"),
            as_of.alias("report_time"),
            F.max(timestamp_col).alias("latest"),
            count_if(col(timestamp_col) > as_of).alias("later_rows"),
        )
        for table, timestamp_col in timestamp_cols.items()
    )


def minus_days(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count receipts in the 1, 7, 30 and 90 days before the report time, to compare window lengths."""
    as_of = periods.timestamp_ntz_literal(settings.as_of)
    paid_at = col("payment_stamp")
    windows = {
        days: paid_at.between(as_of - make_dt_interval(lit(days)), as_of)
        for days in (1, 7, 30, 90)
    }
    counts = [
        count_if(in_window).alias(f"last_{days}_days")
        for days, in_window in windows.items()
    ]
    return read_table(spark, data_dir, "receipts").filter(windows[90]).agg(*counts)


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by year and month number."""
    day = periods.day_of("date_created")
    return (
        read_table(spark, data_dir, "patient")
        .groupBy(year(day).alias("year"), F.month(day).alias("month"))
        .agg(count("*").alias("registrations"))
    )


def sort_months_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live order lines by year and month name, newest first with null dates last."""
    return (
        live_rows(spark, data_dir)
        .groupBy(periods.period_start("order_date", "month").alias("start"))
        .agg(count("*").alias("order_lines"))
        .orderBy(desc("start"))
        .select(
            year("start").alias("year"),
            periods.month_name("start").alias("month"),
            "order_lines",
        )
    )


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts by month name across all years."""
    month = periods.month_name("payment_stamp").alias("month")
    return (
        read_table(spark, data_dir, "receipts")
        .groupBy(month)
        .agg(count("*").alias("receipt_rows"))
    )


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts by weekday name, which is the increment between consecutive backup slots."""
    weekday = periods.weekday_name("payment_stamp").alias("weekday")
    return (
        read_table(spark, data_dir, "receipts")
        .groupBy(weekday)
        .agg(count("*").alias("receipt_rows"))
    )


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `grouped_count` with the date as an ISO string, as displayed in the report."""
    return grouped_count(spark, data_dir).withColumn("day", col("day").cast("string"))


# Age distribution of all patients, as a baseline for the report's recent patients.


def _count_patients_by_band(
    spark: SparkSession, data_dir: str, settings: ReportSettings, bands: ages.AgeBands
) -> DataFrame:
    return (
        patient_demographics(spark, data_dir, settings)
        .groupBy(bands.label("age").alias("band"), "gender")
        .agg(count("*").alias("patients"))
    )


def age_band_five_year(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count all known patients by gender and the age bands of the registration breakdown."""
    return _count_patients_by_band(spark, data_dir, settings, ages.FIVE_YEAR_BANDS)


def age_band_life_stage(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count all known patients by gender and the age bands of the revenue breakdown."""
    return _count_patients_by_band(spark, data_dir, settings, ages.LIFE_STAGE_BANDS)


def age_band_child_adult(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count all known patients by gender and the age bands of the returning-patient breakdown."""
    return _count_patients_by_band(spark, data_dir, settings, ages.CHILD_ADULT_BANDS)


def sort_by_category(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sort `age_band_life_stage` from the youngest band to the oldest."""
    band_order = display.label_position("band", ages.LIFE_STAGE_BANDS.labels)
    patients = age_band_life_stage(spark, data_dir, settings)
    return patients.orderBy(band_order, asc_nulls_last("gender"))


def compose_label(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count all known patients using the labels of the returning-patient distribution."""
    label = display.compose_label("band", "gender").alias("distribution")
    return age_band_child_adult(spark, data_dir, settings).select(label, "patients")
