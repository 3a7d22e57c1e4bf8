"""Property-based tests of invariants between reports, using randomly generated hospital data."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_data import billing_tables, write_tables
from tests.comparison import collect_rows
from wardledger import BillingTables, read_billing_tables
from wardledger.catalog import named_queries
from wardledger.concurrency import run_concurrently
from wardledger.reports.sections import SECTIONS
from wardledger.reports.services import TOTALLED_COLUMNS
from wardledger.settings import DEFAULT_SETTINGS

few_examples = settings(max_examples=3, deadline=None, derandomize=True, database=None)
billing_datasets = st.builds(
    billing_tables, seed=st.integers(2, 10**6), lines=st.integers(100, 400)
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a function that runs named queries on a hospital's tables and collects their rows."""

    def run_queries(hospital, *query_names):
        data_dir = write_tables(tmp_path_factory.mktemp("hospital"), hospital)
        return run_concurrently(
            lambda name: named_queries()[name](spark, data_dir).collect(), query_names
        ).values()

    return run_queries


@few_examples
@given(hospital=billing_datasets)
def test_payer_segments_never_exceed_their_total(results, hospital):
    ([(total, *segments)],) = results(hospital, "payer_segments")
    assert sum(segments) <= total


@few_examples
@given(hospital=billing_datasets)
def test_total_row_sums_services_and_distortion_explains_overstatement(
    results, hospital
):
    (*service_rows, total_row), distortions = results(
        hospital, "reconciliation_totals", "reconciliation_distortion"
    )
    for column in TOTALLED_COLUMNS:
        assert Fraction(total_row[column]) == sum(
            Fraction(row[column] or 0) for row in service_rows
        )
    actual_paid = sum(
        paid or 0
        for _, _, _, _, paid, *_, voided in hospital["order_entries"]
        if voided == 0
    )
    assert (
        total_row.total_amount_paid - sum(row.overstated_by for row in distortions)
        == actual_paid
    )


@few_examples
@given(hospital=billing_datasets)
def test_known_returning_patients_never_exceed_all_returning_patients(
    results, hospital
):
    known_returning, all_returning = results(
        hospital, "returning_distribution_total", "visit_frequency_total"
    )
    assert (
        known_returning[-1].total_patients
        <= all_returning[-1].patients_with_more_visits
    )


@few_examples
@given(hospital=billing_datasets)
def test_visits_and_episodes_account_for_every_dated_receipt(results, hospital):
    valid_count = sum(
        None not in (patient_id, timestamp)
        for patient_id, _, timestamp in hospital["receipts"]
    )
    for groups in results(hospital, "visit_sessions", "care_episodes"):
        assert sum(group.receipt_rows for group in groups) == valid_count


def test_report_is_independent_of_input_partitioning(spark, awkward_dir):
    original = read_billing_tables(spark, awkward_dir)
    repartitioned = BillingTables(lambda name: original[name].repartition(5))

    def collect_report(tables):
        return run_concurrently(
            lambda section: collect_rows(section.rows(tables, DEFAULT_SETTINGS)),
            SECTIONS,
        )

    assert collect_report(repartitioned) == collect_report(original)
