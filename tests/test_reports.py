"""Tests for the management report on a dataset small enough to verify by hand."""

from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.awkward_data import write_tables
from tests.comparison import physical_plan, collect_rows
from wardledger import ReportSettings, read_billing_tables
from wardledger.reports import queries, services
from wardledger.settings import DEFAULT_SETTINGS

at = datetime.fromisoformat


def line(
    patient_id,
    service_id,
    quantity,
    billed,
    paid,
    ordered_at,
    entered_at=None,
    cashier="1",
    voided=0,
):
    timestamps = at(ordered_at), at(entered_at or ordered_at)
    return patient_id, service_id, quantity, billed, paid, *timestamps, cashier, voided


BILLING_TABLE_ROWS = {
    "patient": [
        (1, 0, at("2024-02-14 08:00:00")),
        (2, 0, at("2024-02-12 00:00:00")),
        (3, 1, at("2024-02-01 09:00:00")),
        (4, 0, at("2024-01-15 06:00:00")),
        (5, 0, at("2024-02-01 10:00:00")),
        (6, 0, at("2024-02-20 09:00:00")),
        (7, 0, at("2023-12-31 23:59:59")),
    ],
    "person": [
        (1, date(2019, 2, 14), "F"),
        (2, date(2019, 2, 15), "M"),
        (3, date(2011, 2, 14), "F"),
        (4, date(1973, 2, 14), "M"),
        (5, None, None),
        (6, date(2000, 2, 29), "F"),
    ],
    "services": [(1, "Consult"), (2, "Lab"), (3, "Lab"), (4, "Scan")],
    "service_prices": [
        (1, 1000, "standard", 0),
        (1, 1500, "private", 0),
        (2, 500, "standard", 0),
        (2, 400, "standard", 1),
        (3, 500, "standard", 0),
        (4, 2000, "standard", 1),
    ],
    "order_entries": [
        line(1, 1, 1, 1000, 1000, "2024-02-14 08:10:00"),
        line(1, 2, 1, 0, 0, "2024-02-14 08:20:00", cashier="8"),
        line(
            2,
            1,
            2,
            2000,
            500,
            "2024-02-12 09:00:00",
            "2024-02-13 09:00:00",
            cashier="9",
        ),
        line(2, 2, 1, 500, 0, "2024-02-12 09:05:00", cashier="2"),
        line(3, 3, 1, 500, 500, "2024-01-15 00:00:00"),
        line(4, 4, 1, 2000, 2000, "2023-12-20 10:00:00"),
        line(5, 2, 1, 0, 0, "2024-02-01 10:30:00"),
        line(4, 1, 1, 1000, 1000, "2024-02-14 23:59:59", voided=1),
    ],
    "receipts": [
        (1, "N1", at("2024-02-14 08:15:00")),
        (1, "N2", at("2024-02-14 23:59:59")),
        (2, "N3", at("2024-02-13 09:00:00")),
        (2, None, at("2024-02-13 10:00:00")),
        (3, "N4", at("2024-01-15 00:00:00")),
        (3, "N4", at("2024-02-01 09:30:00")),
        (3, "N4", at("2024-02-02 09:30:00")),
        (4, "N5", at("2024-01-14 23:59:59")),
        (4, "N6", at("2024-01-20 10:00:00")),
        (5, "N7", at("2024-02-01 11:00:00")),
        (5, None, at("2024-02-01 12:00:00")),
        (7, "N8", at("2024-02-05 09:00:00")),
        (7, None, at("2024-02-06 09:00:00")),
        (None, "N9", at("2024-02-12 09:00:00")),
        (None, "N10", at("2024-02-12 10:00:00")),
    ],
}
EXPECTED_RECONCILIATION = [
    (1, "Consult", 6, 3000, 7500, 1, 4500),
    (2, "Lab", 3, 0, 1500, 1, 1500),
    (3, "Lab", 1, 500, 500, 0, 0),
]


@pytest.fixture(scope="module")
def hospital_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hospital"), BILLING_TABLE_ROWS)


def test_week_can_begin_in_the_previous_year(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"patient": [(1, 0, at("2024-12-30 09:00:00"))]})
    counts_df = queries.registration_counts(
        spark, data_dir, ReportSettings(at("2025-01-01 12:00:00"))
    )
    assert [count for _, count in collect_rows(counts_df)] == [0, 0, 1, 0]


def test_settings_control_window_threshold_and_cashiers(spark, hospital_dir):
    settings = replace(
        DEFAULT_SETTINGS, window_days=2, paying_threshold=Decimal(2000), cashiers=("2",)
    )
    assert collect_rows(queries.payer_segments(spark, hospital_dir, settings)) == [
        (3, 1, 1, 0)
    ]
    assert collect_rows(queries.daily_revenue(spark, hospital_dir, settings)) == [
        (date(2024, 2, 12), 500)
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"window_days": -1},
        {"cashiers": (1, 8)},
        {"cashiers": "18"},
        {"as_of": datetime.now(timezone.utc)},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_SETTINGS, **change)


def test_single_price_type_counts_each_line_once(spark, hospital_dir):
    private_df = services.service_reconciliation(
        read_billing_tables(spark, hospital_dir), price_type="private"
    )
    assert collect_rows(private_df) == [(1, "Consult", 3, 1500, 4500, 1, 3000)]


def test_only_case_and_accents_are_ignored_in_service_names(spark, tmp_path):
    names = [
        "Serum a",
        "SÉRUM A",
        "se\u0301rum a",
        "Serum\u00a0a",
        "Serum-a",
        "Serum a\0",
        "",
        None,
    ]
    table_rows = {
        "services": list(enumerate(names)),
        "order_entries": [
            line(1, service_id, 1, 0, 0, "2024-02-01")
            for service_id in range(len(names))
        ],
    }
    usage_df = queries.service_usage_ignoring_case(
        spark, write_tables(tmp_path, table_rows)
    )
    lines_per_name = dict(collect_rows(usage_df.select("service_name", "order_lines")))
    assert lines_per_name == {"Serum a": 3, **dict.fromkeys(names[3:], 1)}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, hospital_dir):
    plan = physical_plan(queries.daily_revenue(spark, hospital_dir))
    assert (
        "GreaterThanOrEqual(created_at,2024-01-15T00:00)" in plan
        and "In(cashier, [1,8,9])" in plan
    )
    assert (
        "ReadSchema: struct<full_price:decimal(18,2),created_at:timestamp_ntz,cashier:string>"
        in plan
    )
