"""Tests for approximate aggregations against exact results computed without Spark."""

from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from tests.comparison import run_sql
from wardledger.analytics import queries
from wardledger.catalog import load_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_patient_estimates_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(load_sql("exact_patients_per_service"), data_dir)
    exact_by_key = {row[:2]: row[2:] for row in exact_rows}
    grains = {
        (False, False): "service_month",
        (False, True): "service",
        (True, False): "month",
        (True, True): "all",
    }
    approx_rows = queries.approx_patients_per_service(spark, data_dir).collect()
    assert len(approx_rows) == len(exact_by_key)
    for grain, service_id, month_start, line_count, *estimates in approx_rows:
        exact_line_count, *exact_counts = exact_by_key[service_id, month_start]
        assert (grain, line_count) == (
            grains[service_id is None, month_start is None],
            exact_line_count,
        )
        for estimate, count in zip(estimates, exact_counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_cost_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    costs_by_month = dict(run_sql(load_sql("sorted_visit_costs"), data_dir)[1])
    approx_rows = queries.approx_visit_cost_quantiles(spark, data_dir).collect()
    assert len(approx_rows) == len(costs_by_month)
    for month_start, visit_count, min_cost, *quantiles, max_cost in approx_rows:
        costs = costs_by_month[month_start]
        assert (visit_count, min_cost, max_cost) == (len(costs), costs[0], costs[-1])
        for probability, cost in zip((0.5, 0.9, 0.99), quantiles):
            assert cost in costs
            assert bisect_left(costs, cost) / visit_count <= probability + 0.002
            assert bisect_right(costs, cost) / visit_count >= probability - 0.002


def test_heavy_hitters_include_all_frequent_accounts_and_exclude_rare_ones(
    spark, data_dir
):
    line_counts = pd.read_parquet(
        f"{data_dir}/order_entries.parquet"
    ).patient_id.value_counts()
    total = line_counts.sum()
    approx_rows = queries.approx_heavy_accounts(spark, data_dir).collect()
    assert set(line_counts[line_counts > 0.002 * total].index) <= {
        row.patient_id for row in approx_rows
    }
    for row in approx_rows:
        assert row.total_lines == total and line_counts[row.patient_id] >= 0.001 * total
        assert abs(row.approx_lines - line_counts[row.patient_id]) <= 0.001 * total
