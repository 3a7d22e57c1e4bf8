"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import generate_all_tables, write_rows
from tests.comparison import assert_matches_sql, partitions_used, collect_rows
from wardledger.catalog import named_queries, load_sql
from wardledger.settings import DEFAULT_SETTINGS
from wardledger.sources.tables import SchemaError
from wardledger.sources.upserts import UpsertTable
from wardledger.streaming import billing, queries
from wardledger.streaming.runtime import StreamJob, read_stream

STREAMING_QUERIES = [name for name in named_queries() if name.startswith("stream_")]
STATIC_TABLES = ("services", "service_prices", "backup_files")


def deliver(folder, table, name, rows):
    write_rows(folder / f"{table}.parquet" / f"{name}.parquet", table, rows)


def line(hour, price=10, patient_id=1):
    timestamp = datetime(2024, 2, 1, hour)
    return patient_id, 1, 1, price, None, timestamp, timestamp, "1", 0


def run_in_three_deliveries(spark, name, folder):
    """Run a query over three shuffled batches, simulating a crash after the second batch is written."""
    query = named_queries()[name]
    source_dir = folder / "arrivals"
    output_dir = str(folder / "job")
    for batch_id in range(3):
        for table, rows in generate_all_tables().items():
            random.Random(9).shuffle(rows)
            if table not in STATIC_TABLES:
                deliver(source_dir, table, batch_id, rows[batch_id::3])
            elif batch_id == 0:
                deliver(source_dir, table, batch_id, rows)
        if batch_id == 1 and name != "stream_receipt_ingest":
            with pytest.raises(StreamingQueryException, match="power cut"):
                query(spark, source_dir, output_dir=output_dir)
        else:
            result = query(spark, source_dir, output_dir=output_dir)
        if batch_id == 1 and name == "stream_receipt_ingest":
            # This job uses a built-in sink, so delete the commit file to simulate a crash before commit.
            for commit_file in folder.glob("job/checkpoints/*/commits/*1*"):
                commit_file.unlink()
    assert_matches_sql(result, load_sql(name), source_dir)


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    original_upsert = UpsertTable.upsert
    failed_jobs = set()

    def upsert_and_fail_once(table, changes, label, delete_where=None):
        is_new = original_upsert(table, changes, label, delete_where)
        job_dir = table.folder.rpartition("/")[0]
        if label == "batch-1" and job_dir not in failed_jobs:
            failed_jobs.add(job_dir)
            raise RuntimeError("power cut")
        return is_new

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(UpsertTable, "upsert", upsert_and_fail_once)
        return {
            name: pool.submit(
                run_in_three_deliveries, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMING_QUERIES
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_matches_sql_after_out_of_order_input_and_restart(interrupted_runs, name):
    interrupted_runs[name].result()


def test_late_line_merges_two_shifts(spark, tmp_path):
    def get_shifts():
        rows = queries.stream_cashier_shifts(
            spark, tmp_path, output_dir=str(tmp_path / "job")
        ).collect()
        return sorted(
            (shift.started_at.hour, shift.ended_at.hour, shift.billed) for shift in rows
        )

    deliver(tmp_path, "order_entries", "early", [line(8), line(12), line(20)])
    assert get_shifts() == [(8, 8, 10), (12, 12, 10), (20, 20, 10)]
    deliver(tmp_path, "order_entries", "late", [line(10), line(19)])
    assert get_shifts() == [(8, 12, 30), (19, 20, 20)]


def test_same_day_receipt_clears_visit_regardless_of_arrival_order(spark, tmp_path):
    def get_unreceipted_patient_ids():
        result = queries.stream_unreceipted_visits(
            spark, tmp_path, output_dir=str(tmp_path / "job")
        )
        return sorted(visit.patient_id for visit in result.collect())

    deliver(
        tmp_path,
        "order_entries",
        "first",
        [line(9, patient_id=1), line(9, patient_id=2)],
    )
    deliver(tmp_path, "receipts", "first", [(3, None, datetime(2024, 2, 1, 1))])
    assert get_unreceipted_patient_ids() == [1, 2]
    deliver(tmp_path, "order_entries", "second", [line(9, patient_id=3)])
    late_receipts = [
        (1, "A-1", datetime(2024, 2, 1, 23)),
        (2, "A-2", datetime(2024, 2, 2)),
    ]
    deliver(tmp_path, "receipts", "second", late_receipts)
    assert get_unreceipted_patient_ids() == [2]


def test_receipt_ingest_deduplicates_and_quarantines_null_timestamps(spark, tmp_path):
    paid_at = datetime(2024, 2, 1, 9)
    for batch_id in range(2):
        deliver(
            tmp_path,
            "receipts",
            batch_id,
            [(None, None, paid_at), (batch_id, "A-1", None)],
        )
        ingested = queries.stream_receipt_ingest(
            spark, tmp_path, output_dir=str(tmp_path / "job")
        )
    assert collect_rows(ingested) == [(None, None, paid_at, paid_at.date())]
    quarantined = spark.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert sorted(collect_rows(quarantined)) == [(0, "A-1", None), (1, "A-1", None)]


def test_missing_table_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="receipts is missing"):
        read_stream(spark, tmp_path, "receipts")


def test_missing_column_raises_schema_error(spark, tmp_path):
    spark.range(1).toDF("patient_id").write.parquet(str(tmp_path / "receipts.parquet"))
    with pytest.raises(SchemaError, match=r"receipts\.receipt_number is missing"):
        read_stream(spark, tmp_path, "receipts")


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_cashier_shifts", "cashier_shifts"),
        ("stream_daily_visits", "daily_visit_parts"),
    ],
)
def test_single_day_batch_reads_and_writes_only_its_month_partition(
    spark, tmp_path, name, table
):
    def run_batch(batch, timestamps):
        deliver(
            tmp_path,
            "order_entries",
            batch,
            [(1, 1, 1, 10, 10, ts, ts, "1", 0) for ts in timestamps],
        )
        deliver(tmp_path, "patient", batch, [(1, 0, ts) for ts in timestamps])
        deliver(tmp_path, "receipts", batch, [])
        return named_queries()[name](spark, tmp_path, output_dir=str(tmp_path / "job"))

    run_batch(
        "first",
        [datetime(2023, 12, 5), datetime(2024, 1, 31, 23), datetime(2024, 2, 1, 2)],
    )
    with partitions_used(tmp_path / "job" / table) as (
        partitions_read,
        partitions_written,
    ):
        result = run_batch("second", [datetime(2024, 2, 1, 0, 30)])
    assert partitions_read[0] == partitions_written == {"202402"}
    assert_matches_sql(result, load_sql(name), tmp_path)


def test_running_job_ingests_files_in_bounded_batches(spark, tmp_path):
    for name in ("first", "second"):
        deliver(tmp_path, "order_entries", name, [line(8)])
    lines = read_stream(spark, tmp_path, "order_entries", batch_bytes=1)
    running_job = billing.daily_revenue(
        lines,
        DEFAULT_SETTINGS,
        StreamJob(str(tmp_path / "job"), interval="100 milliseconds"),
    )
    try:
        (query,) = running_job.queries
        query.processAllAvailable()
        assert collect_rows(running_job.read()) == [(date(2024, 2, 1), 2, 20)]
        assert [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ] == [1, 1]
        (state_operator,) = query.lastProgress.stateOperators
        assert any(
            metric.startswith("rocksdb") for metric in state_operator.customMetrics
        )
    finally:
        running_job.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_job_sets_state_partitions_and_preserves_session_config(spark, tmp_path):
    deliver(tmp_path, "order_entries", "first", [line(8)])
    job = StreamJob(str(tmp_path / "job"), state_partitions=3)
    running_job = billing.patient_accounts(
        read_stream(spark, tmp_path, "order_entries"), DEFAULT_SETTINGS, job
    )
    assert running_job.result().count() == 1
    assert (
        running_job.queries[0].lastProgress.stateOperators[0].numStateStoreInstances
        == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
