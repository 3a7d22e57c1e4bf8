"""Time series metrics: one-year report backfills, gap-filled daily series and month-over-month changes.

Rows are pre-aggregated by day. Multi-day metrics are then computed by exploding each daily total to
the report dates whose window includes it, which avoids both a range join and a global sort.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    rank,
    sequence,
    try_divide,
    when,
)

from wardledger.functions.billing import (
    is_live,
    money_total,
    payer_segment,
    zero_if_null,
)
from wardledger.functions.periods import (
    day_of,
    month_index,
    in_date_range,
    period_start,
)
from wardledger.operators.reshape import calendar, union_all
from wardledger.reports.revenue import billed_per_day
from wardledger.reports.services import monthly_lines
from wardledger.reports.visits import registrations_per_day, returning_patients_per_day
from wardledger.settings import ReportSettings
from wardledger.sources.tables import BillingTables


def _aggregate_by_date(
    df: DataFrame, date_col: str, start: date, end: date, *aggregates: Column
) -> DataFrame:
    """Aggregate by date from ``start`` to ``end`` inclusive, including dates with no rows.

    Every date is padded with a row of nulls, so ``aggregates`` must ignore nulls.
    """
    padded = union_all([df, calendar(df.sparkSession, start, end, date_col)])
    return (
        padded.filter(col(date_col).between(start, end))
        .groupBy(date_col)
        .agg(*aggregates)
    )


def _sum_where(value_col: str, condition: Column) -> Column:
    return zero_if_null(F.sum(when(condition, col(value_col))))


def registration_counts_backfill(
    patient: DataFrame, settings: ReportSettings, days: int = 365
) -> DataFrame:
    """Count non-voided registrations for the year, month, week and day as of each of the last ``days`` days."""
    start = settings.days_ago(days - 1)
    end = settings.today
    scan_start = min(date(start.year, 1, 1), start - timedelta(days=start.weekday()))
    daily = registrations_per_day(
        patient.filter(is_live() & in_date_range("date_created", scan_start, end))
    )
    exploded = daily.withColumn(
        "report_date", explode(sequence("day", date_add("day", 365)))
    )
    cutoffs = {
        f"this_{unit}": period_start("report_date", unit)
        for unit in ("year", "month", "week")
    }
    cutoffs["today"] = col("report_date")
    counts = [
        _sum_where("total_registrations", col("day") >= cutoff).alias(name)
        for name, cutoff in cutoffs.items()
    ]
    return _aggregate_by_date(exploded, "report_date", start, end, *counts)


def returning_patients_backfill(
    receipts: DataFrame, settings: ReportSettings, days: int = 365
) -> DataFrame:
    """Compute exact rolling counts of active and returning patients for each of the last ``days`` days.

    From one visit date until the next, a patient is active while that visit is in the report window,
    and returning while their second-latest receipt is. Each visit date therefore yields one interval
    of report dates for each of the three metrics. A patient's intervals for a metric never overlap,
    and identical intervals are aggregated before being exploded.
    """
    start = settings.days_ago(days - 1)
    end = settings.today
    lookback = settings.window_days
    visits = (
        receipts.dropna(subset="patient_id")
        .filter(in_date_range("payment_stamp", start - timedelta(days=lookback), end))
        .groupBy("patient_id", day_of("payment_stamp").alias("day"))
        .agg(F.count("*").alias("rows"), F.count("receipt_number").alias("numbered"))
    )
    day = col("day")
    patient_window = Window.partitionBy("patient_id").orderBy(day)
    preceding_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_second_latest_receipt_date(count_col: str) -> Column:
        count = col(count_col)
        previous_date = F.max(when(count > 0, day)).over(preceding_window)
        return F.max(when(count > 1, day).when(count == 1, previous_date)).over(
            patient_window
        )

    anchor_dates = {
        "active_patients": day,
        "returning_by_rows": get_second_latest_receipt_date("rows"),
        "returning_by_numbers": get_second_latest_receipt_date("numbered"),
    }
    # The last report date whose window contains each anchor date, or null if that precedes the visit.
    expiries = {
        name: when(datediff(day, name) <= lookback, date_add(name, lookback))
        for name in anchor_dates
    }
    day_before_next_visit = date_sub(lead(day).over(patient_window), 1)
    intervals = (
        visits.withColumns(
            {
                **anchor_dates,
                "until": least(day_before_next_visit, date_add(day, lookback)),
            }
        )
        .withColumns(expiries)
        .groupBy("day", "until", *anchor_dates)
        .agg(F.count("*").alias("patients"))
        .withColumn("report_date", explode(sequence("day", "until")))
    )
    counts = [
        _sum_where("patients", col("report_date") <= col(name)).alias(name)
        for name in anchor_dates
    ]
    return _aggregate_by_date(intervals, "report_date", start, end, *counts)


def daily_trend_calendar(
    tables: BillingTables, settings: ReportSettings, days: int = 365
) -> DataFrame:
    """Return visits and billing for each of the last ``days`` days.

    Billing covers only the configured cashiers and includes a rolling 7-day total and week-over-week change.
    """
    start = settings.days_ago(days - 1)
    end = settings.today
    lines = tables["order_entries"].filter(
        in_date_range("created_at", start - timedelta(days=7), end)
    )
    daily = union_all(
        [
            registrations_per_day(
                tables["patient"].filter(in_date_range("date_created", start, end))
            ),
            returning_patients_per_day(
                tables["receipts"].filter(in_date_range("payment_stamp", start, end))
            ),
            billed_per_day(lines, settings).withColumnRenamed(
                "transaction_date", "day"
            ),
        ]
    )
    days_back = col("days_back")
    exploded = daily.withColumn("days_back", explode(lit(list(range(8)))))
    registrations = _sum_where("total_registrations", days_back == 0)
    returning = _sum_where("total_returning_patients", days_back == 0)
    billed = money_total("total_collected", where=days_back == 0)
    return _aggregate_by_date(
        exploded.withColumn("calendar_date", date_add("day", days_back)),
        "calendar_date",
        start,
        end,
        registrations.alias("registrations"),
        returning.alias("returning_patients"),
        (registrations + returning).alias("total_visits"),
        billed.alias("billed"),
        money_total("total_collected", where=days_back < 7).alias("billed_7_days"),
        (billed - money_total("total_collected", where=days_back == 7)).alias(
            "change_on_week"
        ),
    )


def monthly_service_growth(tables: BillingTables) -> DataFrame:
    """Return monthly line counts and rank per service name, with prior-month and prior-year comparisons."""
    line_count = col("order_lines")
    window = Window.partitionBy("service_name").orderBy(month_index("month_start"))
    previous_count = col("previous_month_lines")
    return (
        monthly_lines(tables)
        .filter(col("month_start").isNotNull())
        .withColumns(
            {
                "usage_rank": rank().over(
                    Window.partitionBy("month_start").orderBy(line_count.desc())
                ),
                "previous_month_lines": zero_if_null(
                    F.sum(line_count).over(window.rangeBetween(-1, -1))
                ),
                "previous_year_lines": zero_if_null(
                    F.sum(line_count).over(window.rangeBetween(-12, -12))
                ),
            }
        )
        .withColumn("growth", try_divide(line_count - previous_count, previous_count))
    )


def payer_segment_transitions(
    order_entries: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Count month-to-month payer segment transitions, using ``absent`` for patients with no lines next month."""
    window = Window.partitionBy("patient_id").orderBy("month_start")
    is_active_next_month = lead("month_start").over(window) == add_months(
        "month_start", 1
    )
    next_segment = when(is_active_next_month, lead("segment").over(window)).otherwise(
        "absent"
    )
    return (
        order_entries.dropna(subset=["patient_id", "order_date"])
        .groupBy("patient_id", period_start("order_date", "month").alias("month_start"))
        .agg(payer_segment(settings.paying_threshold).alias("segment"))
        .withColumn("next_segment", next_segment)
        .groupBy("month_start", "segment", "next_segment")
        .agg(F.count("*").alias("patients"))
    )
