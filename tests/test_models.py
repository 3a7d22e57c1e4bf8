"""Tests for the models: accuracy on held-out outcomes, data leakage and saved artifacts."""

import shutil
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.awkward_data import write_rows, write_tables
from tests.comparison import assert_matches_sql, run_sql, session_settings
from wardledger import read_billing_tables
from wardledger.catalog import expand_sql, load_sql
from wardledger.models import queries
from wardledger.models.classifier import load_model
from wardledger.models.return_visits import return_features, visit_histories
from wardledger.models.segments import FEATURES
from wardledger.sources.datasets import open_dataset

CUT_OFF = datetime(2024, 1, 15)


def area_under_curve(scores, outcomes):
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    rank_sum = scores.astype(float).rank()[outcomes].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def read_rows(data_dir, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def copy_with_replaced_table(data_dir, target_dir, table, rows, tables_to_copy):
    """Write ``rows`` as ``table`` in ``target_dir``, copy ``tables_to_copy`` there and return its path."""
    write_rows(target_dir / f"{table}.parquet", table, rows)
    for name in tables_to_copy:
        shutil.copyfile(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    return str(target_dir)


def assert_beats_baselines(run, probabilities, outcomes, baseline_scores):
    metrics = {
        "cases": len(outcomes),
        "auc": area_under_curve(probabilities, outcomes),
        "baseline_auc": area_under_curve(baseline_scores, outcomes),
        "mse": ((probabilities - outcomes) ** 2).mean(),
        "baseline_mse": outcomes.var(ddof=0),
    }
    assert (
        metrics["auc"] >= metrics["baseline_auc"]
        and metrics["mse"] <= metrics["baseline_mse"]
    )
    assert run.properties["quality"] == pytest.approx(metrics, abs=1e-6)


@pytest.fixture(scope="module")
def returns(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("returns")
    predictions_df = queries.return_visit_model(
        spark, medium_dir, output_dir=str(output_dir)
    )
    return output_dir, predictions_df.toPandas().set_index("patient_id")


@pytest.fixture(scope="module")
def risks(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("risks")
    predictions_df = queries.underpayment_risk_model(
        spark, medium_dir, output_dir=str(output_dir)
    )
    return output_dir, predictions_df.toPandas().set_index(["patient_id", "visit_date"])


def test_return_model_beats_recency_and_constant_baselines(spark, returns, medium_dir):
    output_dir, predictions = returns
    _, outcomes = run_sql(load_sql("return_outcomes"), medium_dir)
    last_seen = pd.Series({patient_id: seen for patient_id, _, seen in outcomes})
    run = open_dataset(spark, output_dir)
    assert_beats_baselines(
        run,
        predictions.return_probability,
        predictions.returned,
        last_seen[predictions.index],
    )


def test_receipts_after_cutoff_do_not_leak_into_return_probability(
    spark, returns, medium_dir, tmp_path
):
    earlier_receipts = [
        row for row in read_rows(medium_dir, "receipts") if row[2] and row[2] < CUT_OFF
    ]
    predictions_df = queries.return_visit_model(
        spark,
        copy_with_replaced_table(
            medium_dir, tmp_path, "receipts", earlier_receipts, ["person"]
        ),
    )
    probabilities = {
        row.patient_id: row.return_probability for row in predictions_df.collect()
    }
    assert probabilities == returns[1].return_probability.to_dict()


def test_saved_model_reproduces_saved_predictions(spark, returns, medium_dir):
    output_dir, predictions = returns
    histories_df = visit_histories(
        read_billing_tables(spark, medium_dir), CUT_OFF.date(), 31
    )
    rescored_df = histories_df.select(
        "patient_id", load_model(spark, output_dir).probability(return_features())
    )
    assert dict(rescored_df.collect()) == predictions.return_probability.to_dict()


def test_risk_model_beats_billed_amount_and_constant_baselines(spark, risks):
    output_dir, predictions = risks
    assert_beats_baselines(
        open_dataset(spark, output_dir),
        predictions.risk,
        predictions.underpaid,
        predictions.billed,
    )


def test_payments_after_cutoff_do_not_leak_into_risk(
    spark, risks, medium_dir, tmp_path
):
    masked_lines = [
        (*row[:4], 0, *row[5:]) if row[5] and row[5] >= CUT_OFF else row
        for row in read_rows(medium_dir, "order_entries")
    ]
    predictions_df = queries.underpayment_risk_model(
        spark,
        copy_with_replaced_table(
            medium_dir, tmp_path, "order_entries", masked_lines, ["person"]
        ),
    )
    assert {
        (row.patient_id, row.visit_date): row.risk for row in predictions_df.collect()
    } == risks[1].risk.to_dict()


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "learned", "greatest", "facts"),
    [
        (
            queries.return_visit_model,
            "return_probability",
            1,
            "SELECT patient_id, returned FROM ${return_outcomes}",
        ),
        (queries.underpayment_risk_model, "risk", 1, "${underpayment_outcomes}"),
        (queries.patient_usage_clusters, "cluster", 4, "${usage_features}"),
    ],
    ids=["returns", "risks", "clusters"],
)
def test_predictions_are_in_range_and_other_columns_match_sql(
    spark, request, data, query, learned, greatest, facts
):
    data_dir = request.getfixturevalue(data)
    predictions_df = query(spark, data_dir)
    assert_matches_sql(predictions_df.drop(learned), expand_sql(facts), data_dir)
    assert (
        predictions_df.where(col(learned).between(0, greatest)).count()
        == predictions_df.count()
    )


def test_clusters_converge_with_lower_inertia_than_billing_quintiles(
    spark, medium_dir, tmp_path
):
    clustered = queries.patient_usage_clusters(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    clustered = clustered.sort_values(["log_billed", "patient_id"], ignore_index=True)
    points = clustered[list(FEATURES)]

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    means = points.groupby(clustered.cluster).mean()
    nearest = (
        ((points.to_numpy()[:, None] - means.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(means.index) == [0, 1, 2, 3, 4]
        and (nearest == clustered.cluster).mean() >= 0.95
    )
    assert means.log_billed.is_monotonic_increasing
    assert compute_inertia(clustered.cluster) <= compute_inertia(
        clustered.index * 5 // len(clustered)
    )
    centres = (
        open_dataset(spark, tmp_path)
        .table("centres")
        .toPandas()
        .set_index("cluster")
        .sort_index()
    )
    assert np.allclose(
        centres[list(FEATURES)], means
    ) and centres.patients.sum() == len(clustered)


def test_linear_trend_with_weekly_seasonality_is_forecast_exactly(spark, tmp_path):
    def billed_on(day):
        return 100 + 3 * (day - date(2023, 2, 15)).days + 50 * day.weekday()

    timestamps = [
        datetime(2023, 2, 15, 9) + timedelta(days=offset) for offset in range(364)
    ]
    lines = [(1, 1, 1, billed_on(ts.date()), 0, ts, ts, "1", 0) for ts in timestamps]
    forecast_df = queries.service_demand_forecast(
        spark,
        write_tables(tmp_path, {"order_entries": lines, "services": [(1, "Lab")]}),
    )
    assert forecast_df.count() == 30
    for row in forecast_df.collect():
        assert (row.forecast_lines, row.forecast_billed) == pytest.approx(
            (1, billed_on(row.forecast_date))
        )


def test_injected_anomalies_rank_near_top_of_worklist(spark, medium_dir, tmp_path):
    lines = read_rows(medium_dir, "order_entries")
    ((service_id, price),) = run_sql(
        """SELECT service_id, full_price FROM order_entries WHERE quantity = 1 AND full_price > 0
           GROUP BY ALL ORDER BY count(*) DESC LIMIT 1""",
        medium_dir,
    )[1]
    # Synthetic anomalies: a mistyped quantity, a misplaced decimal point and a mistyped payment.
    anomalies = {
        "unusual_quantity": (-1, service_id, 111, 111 * price, 111 * price),
        "unusual_charge": (-2, service_id, 1, 1000 * price, 1000 * price),
        "unusual_payment": (-3, service_id, 1, price, 500 * price),
    }
    lines += [(*anomaly, CUT_OFF, CUT_OFF, "1", 0) for anomaly in anomalies.values()]
    data_dir = copy_with_replaced_table(
        medium_dir, tmp_path, "order_entries", lines, ["services", "service_prices"]
    )
    worklist = queries.unusual_billing_lines(spark, data_dir).collect()

    assert [row.audit_rank for row in worklist] == list(range(1, len(worklist) + 1))
    assert [row.score for row in worklist] == sorted(
        (row.score for row in worklist), reverse=True
    )
    top_reasons = {row.patient_id: row.reasons for row in worklist[:20]}
    for reason, (patient_id, *_) in anomalies.items():
        assert top_reasons.get(patient_id) == reason


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_worklist_contains_only_non_voided_source_lines(spark, request, data):
    data_dir = request.getfixturevalue(data)
    active_lines = {
        row[:-1] for row in read_rows(data_dir, "order_entries") if row[-1] == 0
    }
    worklist = queries.unusual_billing_lines(spark, data_dir).collect()
    assert bool(worklist) == bool(active_lines)
    assert all(
        tuple(row[1:9]) in active_lines and row.reasons and np.isfinite(row.score)
        for row in worklist
    )


def test_worklist_includes_all_anomalies_without_truncation(
    spark, medium_dir, tmp_path
):
    # Synthetic anomalies: 1,500 payments with three extra zeros, a third of them duplicates of one line.
    normal_lines = [(1, 1, 1, 100, 100, CUT_OFF, CUT_OFF, "1", 0)] * 150_000
    anomalies = [
        (-max(i, 500), 1, 1, 100, 100_000, CUT_OFF, CUT_OFF, "1", 0)
        for i in range(1500)
    ]
    data_dir = copy_with_replaced_table(
        medium_dir,
        tmp_path,
        "order_entries",
        normal_lines + anomalies,
        ["services", "service_prices"],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        worklist = queries.unusual_billing_lines(spark, data_dir).collect()
    expected = list(enumerate(sorted(line[0] for line in anomalies), 1))
    assert [(row.audit_rank, row.patient_id) for row in worklist] == expected
