"""Predict which visits will be underpaid."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, log1p, when

from wardledger.functions.billing import is_live, is_underpaid, money_sum, zero_if_null
from wardledger.functions.periods import day_of, timestamp_ntz_literal
from wardledger.models.classifier import Predictions, save_run, train
from wardledger.operators.joins import person_demographics
from wardledger.settings import ReportSettings
from wardledger.sources.scratch import materialize, temporary_folder
from wardledger.sources.tables import BillingTables


def charged_visits(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Return one row per patient and charged day up to the report date, with prior billing history.

    The history stops at the start of the report window, so payments in the window cannot leak into it.
    """
    is_charged = is_live() & (col("full_price") > 0) & col("patient_id").isNotNull()
    patient_window = Window.partitionBy("patient_id").orderBy("visit_date")
    history_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    is_before_report = col("visit_date") < settings.window_start

    def sum_history(count_col: str) -> Column:
        return zero_if_null(
            F.sum(when(is_before_report, col(count_col))).over(history_window)
        )

    return (
        tables["order_entries"]
        .filter(
            is_charged
            & (
                col("order_date")
                < timestamp_ntz_literal(settings.today + timedelta(days=1))
            )
        )
        .groupBy("patient_id", day_of("order_date").alias("visit_date"))
        .agg(
            money_sum("full_price").alias("billed"),
            count("*").alias("lines"),
            count_if(is_underpaid()).alias("unpaid_lines"),
        )
        .select(
            "patient_id",
            "visit_date",
            "billed",
            "lines",
            (col("unpaid_lines") > 0).alias("underpaid"),
            sum_history("lines").alias("past_lines"),
            sum_history("unpaid_lines").alias("past_unpaid_lines"),
        )
        .join(person_demographics(tables, settings.window_start), "patient_id", "left")
    )


def risk_features() -> dict[str, Column]:
    """Return the model's feature expressions over the output of `charged_visits`."""
    # Smooth with a prior of five lines, 10% unpaid, to avoid extreme rates for short histories.
    unpaid_share = (col("past_unpaid_lines") + 0.5) / (col("past_lines") + 5)
    return {
        "log_billed": log1p("billed"),
        "log_lines": log("lines"),
        "log_past_lines": log1p("past_lines"),
        "unpaid_share": unpaid_share,
        "log_unpaid_share": log(unpaid_share),
        "is_child": when(col("age") < 13, 1.0).otherwise(0.0),
        "has_no_age": col("age").isNull().cast("double"),
    }


def predict_underpayment(
    tables: BillingTables, settings: ReportSettings, output_dir: str
) -> DataFrame:
    """Return the underpayment ``risk`` and actual outcome of each visit in the report window.

    Trains on all earlier visits. Saves the model, predictions and evaluation metrics to ``output_dir``.
    """
    visits_df = charged_visits(tables, settings)
    in_window = col("visit_date") >= settings.window_start
    with temporary_folder(visits_df.sparkSession, "visits") as scratch_dir:
        visits_df = materialize(visits_df, "visits", scratch_dir)
        model = train(visits_df.filter(~in_window), risk_features(), "underpaid")
        scored_df = visits_df.filter(in_window).withColumn(
            "risk", model.probability(risk_features())
        )
        saved_df = save_run(
            model,
            Predictions(scored_df, "underpaid", "risk", baseline=col("billed")),
            output_dir,
        )
    return saved_df.select("patient_id", "visit_date", "billed", "underpaid", "risk")
