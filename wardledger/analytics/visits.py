"""Visit sessionization and return patterns, derived from order lines and receipts.

Each analysis pre-aggregates a patient's rows by day or time bucket. Per-patient sorts and collected
arrays are therefore bounded by the date range, even for a walk-in account with a third of all rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from wardledger.functions.ages import CHILD_ADULT_BANDS
from wardledger.functions.billing import is_live, zero_if_null
from wardledger.functions.periods import (
    day_of,
    month_index,
    period_start,
    seconds_between,
)
from wardledger.operators.asof import join_next
from wardledger.operators.joins import with_demographics
from wardledger.operators.ordered import (
    histogram_percentile,
    merge_spans,
    time_spans,
    with_cumulative_counts,
)
from wardledger.operators.reshape import union_all
from wardledger.schemas import MONEY_TOTAL
from wardledger.settings import ReportSettings
from wardledger.sources.tables import BillingTables


def visit_days(receipts: DataFrame) -> DataFrame:
    """Count ``receipt_rows`` per patient and payment ``day``, ignoring null patient ids and timestamps."""
    return (
        receipts.dropna(subset=["patient_id", "payment_stamp"])
        .groupBy("patient_id", day_of("payment_stamp").alias("day"))
        .agg(count("*").alias("receipt_rows"))
    )


def visit_sessions(
    order_entries: DataFrame,
    receipts: DataFrame,
    session_gap: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Sessionize each patient's live lines and receipts into visits, splitting on gaps over ``session_gap``."""
    events = union_all(
        [
            order_entries.filter(is_live()).withColumns(
                {"time": col("order_date"), "is_line": lit(1)}
            ),
            receipts.withColumns({"time": col("payment_stamp"), "is_line": lit(0)}),
        ]
    ).dropna(subset=["patient_id", "time"])
    measures = {
        "order_lines": col("is_line"),
        "receipt_rows": 1 - col("is_line"),
        "billed": zero_if_null("full_price"),
        "paid": zero_if_null("amount_paid"),
    }
    spans = time_spans(events, ["patient_id"], "time", session_gap, measures)
    return (
        merge_spans(spans, ["patient_id"], session_gap, list(measures))
        .withColumns({name: col(name).cast(MONEY_TOTAL) for name in ("billed", "paid")})
        .withColumnRenamed("session_no", "visit_no")
    )


def care_episodes(receipts: DataFrame, days: int = 30) -> DataFrame:
    """Group each patient's visits into episodes, each covering a first visit and the next ``days`` days.

    Each episode's start depends on the previous episode's start, which a window function cannot
    express. The starts are instead computed by folding over the patient's sorted distinct visit dates.
    """

    def append_if_new_episode(acc: Column, day: Column) -> Column:
        in_current_episode = datediff(day, try_element_at(acc, lit(-1))) <= days
        return when(in_current_episode, acc).otherwise(array_append(acc, day))

    def build_episode(start: Column, index: Column) -> Column:
        visits = F.filter(
            "visits", lambda visit: datediff(visit.day, start).between(0, days)
        )
        return struct(
            (index + 1).alias("episode_no"),
            start.alias("start_date"),
            visits.alias("covered"),
        )

    episode_starts = aggregate(
        "visits.day", array().cast("array<date>"), append_if_new_episode
    )
    receipt_rows = aggregate(
        "covered.receipt_rows", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        visit_days(receipts)
        .groupBy("patient_id")
        .agg(sort_array(collect_list(struct("day", "receipt_rows"))).alias("visits"))
        .select("patient_id", inline(transform(episode_starts, build_episode)))
        .select(
            "patient_id",
            "episode_no",
            "start_date",
            array_max("covered.day").alias("last_visit_date"),
            size("covered").alias("visit_days"),
            receipt_rows.alias("receipt_rows"),
        )
    )


def return_intervals(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Summarize the days between known patients' consecutive visit dates, by child/adult band and gender."""
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    days_since_last = datediff("day", lag("day").over(patient_window))
    gaps = (
        visit_days(tables["receipts"])
        .withColumns(
            {"gap": days_since_last, "visit_no": row_number().over(patient_window)}
        )
        .filter(col("visit_no") > 1)
    )
    group_cols = ["age_category", "gender"]
    histogram = (
        with_demographics(gaps, tables, settings.today)
        .groupBy(CHILD_ADULT_BANDS.label("age").alias("age_category"), "gender", "gap")
        .agg(
            count("*").alias("times"),
            count_if(col("visit_no") == 2).alias("first_returns"),
        )
    )
    gap, frequency = col("gap"), col("times")
    return (
        with_cumulative_counts(histogram, group_cols, "gap", "times")
        .groupBy(group_cols)
        .agg(
            F.sum("first_returns").alias("patients"),
            F.sum(frequency).alias("gaps"),
            (F.sum(gap * frequency) / F.sum(frequency)).alias("mean_days"),
            histogram_percentile("gap", 50).alias("median_days"),
            histogram_percentile("gap", 90).alias("p90_days"),
            F.sum(when(gap <= 30, frequency).otherwise(0)).alias("gaps_within_30_days"),
        )
    )


def retention_cohorts(patient: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute monthly retention for each registration cohort of live patients, from the cohort month on."""
    cohort_members = patient.filter(is_live() & col("date_created").isNotNull()).select(
        "patient_id", period_start("date_created", "month").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = receipts.select(
        "patient_id", month_index("payment_stamp").alias("month")
    ).distinct()
    return (
        active_months.join(cohort_members, "patient_id")
        .withColumn("months_since", col("month") - month_index("cohort_month"))
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_patients"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", col("active_patients") / col("cohort_size"))
    )


def match_receipts(
    order_entries: DataFrame,
    receipts: DataFrame,
    tolerance: timedelta = timedelta(hours=24),
) -> DataFrame:
    """As-of join each live line to the patient's first receipt at or after it, if any, within ``tolerance``.

    Timestamp ties go to the smallest receipt number. One receipt can match many lines.
    """
    lines = order_entries.filter(is_live()).select(
        "patient_id", "service_id", "order_date", "full_price"
    )
    grouped_receipts = receipts.groupBy("patient_id", "payment_stamp")
    payments = grouped_receipts.agg(F.min("receipt_number").alias("receipt_number"))
    return join_next(
        lines, payments, "patient_id", "order_date", "payment_stamp", tolerance
    ).select(
        *lines.columns,
        "receipt_number",
        "payment_stamp",
        seconds_between("order_date", "payment_stamp").alias("wait_seconds"),
    )
