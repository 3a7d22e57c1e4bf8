"""Predict which existing patients will return in the next report window."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, lit, log1p, when

from wardledger.functions.periods import day_of, seconds_between, timestamp_ntz_literal
from wardledger.models.classifier import Predictions, save_run, train
from wardledger.operators.joins import person_demographics
from wardledger.settings import ReportSettings
from wardledger.sources.tables import BillingTables

RECENT_DAYS = (30, 90, 365)


def visit_histories(
    tables: BillingTables, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build the point-in-time history and ``returned`` label for each patient seen before ``cutoff_date``.

    Only the label uses data from the ``horizon_days`` days starting on the cutoff date.
    """
    horizon_end = timestamp_ntz_literal(cutoff_date + timedelta(days=horizon_days))
    daily_visits = (
        tables["receipts"]
        .filter(col("patient_id").isNotNull() & (col("payment_stamp") < horizon_end))
        .groupBy(
            "patient_id",
            datediff(lit(cutoff_date), day_of("payment_stamp")).alias("days_back"),
        )
        .agg(F.max("payment_stamp").alias("stamp"))
    )
    days_back = col("days_back")
    last_seen = F.max(when(days_back > 0, col("stamp")))
    return (
        daily_visits.groupBy("patient_id")
        .agg(
            bool_or(days_back <= 0).alias("returned"),
            seconds_between(last_seen, timestamp_ntz_literal(cutoff_date)).alias(
                "seconds_away"
            ),
            F.max(days_back).alias("days_known"),
            count_if(days_back > 0).alias("visits"),
            *[
                count_if(days_back.between(1, lookback)).alias(f"visits_{lookback}")
                for lookback in RECENT_DAYS
            ],
        )
        .filter(col("visits") > 0)
        .join(person_demographics(tables, cutoff_date), "patient_id", "left")
    )


def return_features() -> dict[str, Column]:
    """Build the model's feature expressions over the output of `visit_histories`."""
    count_cols = [
        "days_known",
        "visits",
        *[f"visits_{lookback}" for lookback in RECENT_DAYS],
    ]
    return {
        "log_days_away": log1p(col("seconds_away") / timedelta(days=1).total_seconds()),
        **{f"log_{name}": log1p(name) for name in count_cols},
        "is_under_five": when(col("age") < 5, 1.0).otherwise(0.0),
        "is_over_fifty": when(col("age") > 50, 1.0).otherwise(0.0),
        "is_female": when(col("gender").rlike("^[Ff]"), 1.0).otherwise(0.0),
    }


def predict_returns(
    tables: BillingTables, settings: ReportSettings, output_dir: str
) -> DataFrame:
    """Predict each existing patient's ``return_probability`` for the report window, with the actual outcome.

    The model is trained on the preceding window of the same length to avoid leakage from the report
    window. The model, predictions and evaluation metrics are saved to ``output_dir``.
    """
    horizon_days = settings.window_days + 1
    train_df = visit_histories(
        tables, settings.window_start - timedelta(days=horizon_days), horizon_days
    )
    model = train(train_df, return_features(), "returned")

    test_df = visit_histories(tables, settings.window_start, horizon_days)
    scored_df = test_df.withColumn(
        "return_probability", model.probability(return_features())
    )
    predictions = Predictions(
        scored_df, "returned", "return_probability", baseline=-col("seconds_away")
    )
    return save_run(model, predictions, output_dir).select(
        "patient_id", "returned", "return_probability"
    )
