"""Tests for properties that keep jobs fast on large, skewed data, checked on inputs of modest size."""

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, floor, format_string, lit, spark_partition_id

from tests.awkward_data import generate_all_tables, write_tables
from tests.comparison import (
    assert_matches_sql,
    collect_row_counts,
    physical_plan,
    session_settings,
    written_plans,
)
from wardledger import BillingTables, read_billing_tables, read_table
from wardledger.catalog import named_queries, load_sql
from wardledger.concurrency import run_concurrently
from wardledger.dumps.tuples import parse_insert_lines
from wardledger.operators.asof import join_next
from wardledger.operators.ordered import running_total
from wardledger.operators.skew import SALT, lookup_join, plan_salting
from wardledger.reports import services
from wardledger.reports.sections import SECTIONS
from wardledger.settings import DEFAULT_SETTINGS

ROWS = 12_000
MORNING = datetime(2024, 2, 1, 9)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, and disable AQE so each shuffle partition stays a separate task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def largest_task_share(df):
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_preaggregating_duplicates_preserves_section_results(spark, tmp_path):
    table_rows = {
        name: rows + rows[::3] for name, rows in generate_all_tables().items()
    }
    table_rows["person"].append((1, date(2021, 5, 5), "M"))
    table_rows["services"].append((1, "Another name"))
    baseline = read_billing_tables(spark, write_tables(tmp_path, table_rows))
    preaggregated = BillingTables(baseline.get, unique_ids=False)
    for section in SECTIONS:
        actual, expected = (
            collect_row_counts(section.compute(tables, DEFAULT_SETTINGS))
            for tables in (preaggregated, baseline)
        )
        assert actual == expected, section.name


def test_queries_match_sql_without_broadcast_joins(
    spark, awkward_dir, without_broadcasts
):
    def check_query(name):
        assert_matches_sql(
            named_queries()[name](spark, awkward_dir), load_sql(name), awkward_dir
        )

    lookup_queries = [
        "billing_fact_table",
        "linked_patient_accounts",
        "quarantine_order_lines",
        "receipt_number_conflicts",
        "revenue_cube",
        "tariff_history",
        "unmatched_reversals",
    ]
    run_concurrently(check_query, lookup_queries)


def test_lookup_join_broadcasts_only_within_threshold(spark):
    df = spark.range(10**6)
    lookup_df = spark.range(1000)
    assert SALT not in physical_plan(lookup_join(df, lookup_df, ["id"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = physical_plan(lookup_join(df, lookup_df, ["id"]))
    assert SALT in plan
    assert "Broadcast" not in plan


def test_lookup_join_distributes_duplicates_from_single_partition(
    spark, without_broadcasts
):
    duplicates_df = spark.range(ROWS, numPartitions=1).select(
        floor(col("id") / ROWS).alias("id")
    )
    joined_df = lookup_join(
        duplicates_df, spark.range(9).withColumn("value", -col("id")), ["id"]
    )
    assert largest_task_share(joined_df) < 0.25
    # One sort for each side of the join, plus one that makes the salting deterministic.
    assert physical_plan(joined_df).count(") Sort ") == 3


def test_salting_is_deterministic_on_retry_regardless_of_row_order(spark):
    rows = [(1, i % 5 or None, i % 3 or None) for i in range(900)]
    rows += [(key, 1, None) for key in range(2, 300)]

    def collect_salted(input_rows):
        df = spark.createDataFrame(input_rows, "key int, one int, other int").coalesce(
            1
        )
        return collect_row_counts(plan_salting(df, ["key"]).spread(df))

    first_attempt = collect_salted(rows)
    assert len({row[-1] for row in first_attempt}) > 50
    assert collect_salted(rows[::-1]) == first_attempt


def test_running_total_distributes_single_account_across_tasks(
    spark, without_broadcasts
):
    entries_df = spark.range(ROWS).withColumn("account", lit(1))
    totals_df = running_total(
        entries_df, ["account"], "id", floor(col("id") / 50), col("id"), "total"
    )
    assert largest_task_share(totals_df) < 0.25


def test_asof_join_distributes_duplicate_rows_across_tasks(spark, without_broadcasts):
    timestamp = lit(str(MORNING)).cast("timestamp_ntz")
    left_df = spark.range(ROWS, numPartitions=120).select(
        (col("id") * 0).alias("key"), timestamp.alias("asked")
    )
    events_df = spark.range(1).select(
        col("id").alias("key"), timestamp.alias("happened")
    )
    matched_df = join_next(
        left_df, events_df, "key", "asked", "happened", timedelta(hours=1)
    )
    assert largest_task_share(matched_df) < 0.3
    assert collect_row_counts(matched_df) == {(0, MORNING, MORNING): ROWS}


def test_single_dump_is_parsed_in_parallel(spark, without_broadcasts):
    line_text = format_string("INSERT INTO `patient` VALUES (%d);", "id")
    lines_df = spark.range(ROWS, numPartitions=1).select(lit(1), "id", line_text)
    assert (
        largest_task_share(
            parse_insert_lines(lines_df.toDF("file_id", "line_no", "line_text"))
        )
        < 0.3
    )


@pytest.mark.parametrize("section", SECTIONS, ids=lambda section: section.name)
def test_section_scans_each_table_only_once(spark, awkward_dir, section):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            section.page(read_billing_tables(spark, awkward_dir), DEFAULT_SETTINGS)
        )
    scan_counts = Counter(
        line for line in plan.splitlines() if line.startswith("Location:")
    )
    assert set(scan_counts.values()) == {1}


def find_file_scans(plans, column_pattern):
    """Return the file scans that read a column matching ``column_pattern``."""
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if re.search(rf"FileScan \w+ \S*({column_pattern})#", line)
    ]


@pytest.mark.parametrize("name", ["verify_dumps", "snapshot_diff"])
def test_dump_text_is_scanned_twice_and_shuffled_once(
    spark, awkward_dir, without_broadcasts, name
):
    with written_plans() as plans:
        named_queries()[name](spark, awkward_dir).write.format("noop").mode(
            "append"
        ).save()
    assert len(find_file_scans(plans, "line_text")) == 2
    assert (
        len(
            re.findall(
                r"Exchange .*\n[\W\d]*Project \[(?:.*, )?line_text#", "".join(plans)
            )
        )
        == 1
    )


def test_dump_text_in_many_files_is_not_shuffled_if_its_outline_is_small(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "dump_lines")
    lines_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "dump_lines.parquet")
    )
    parsed_df = parse_insert_lines(read_table(spark, tmp_path, "dump_lines"))
    assert "hashpartitioning" not in physical_plan(parsed_df)
    assert (
        parsed_df.exceptAll(parse_insert_lines(lines_df)).isEmpty()
        and parsed_df.count() == parse_insert_lines(lines_df).count()
    )
