"""Test the output of scheduled jobs and their behavior on failure and restart."""

import json
import logging
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, pmod

from tests.comparison import (
    assert_matches_sql,
    collect_row_counts,
    partitions_used,
    collect_rows,
)
from wardledger import read_billing_tables, read_table
from wardledger.analytics.marts import write_billing_facts
from wardledger.audits.order_lines import quarantine_order_lines
from wardledger.catalog import load_sql
from wardledger.plans.order_merge import merge_dumps
from wardledger.plans.usage_summary import merge_load, usage_summary
from wardledger.settings import DEFAULT_SETTINGS
from wardledger.sources.tables import read_backup_tables
from wardledger.sources.upserts import UpsertTable

NOON = DEFAULT_SETTINGS.as_of


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def simulate_failure(*_):
    raise SimulatedFailure


def test_incremental_merge_with_failure_matches_full_merge(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files_df, lines_df = read_backup_tables(spark, awkward_dir)
    upsert = UpsertTable.upsert

    def merge_up_to(day):
        return merge_dumps(
            files_df.filter(dayofmonth("modified_at") <= day), lines_df, tmp_path
        )

    def fail_on_orders_upsert(table, *args):
        return (
            simulate_failure()
            if table.folder.endswith("orders")
            else upsert(table, *args)
        )

    merge_up_to(7)
    merge_up_to(8)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(UpsertTable, "upsert", fail_on_orders_upsert)
        merge_up_to(9)
    merge_up_to(29)
    assert_matches_sql(merge_up_to(29), load_sql("merge_snapshot_orders"), awkward_dir)


def test_late_arriving_dumps_are_merged_in_order(spark, small_dir, tmp_path):
    files_df, lines_df = read_backup_tables(spark, small_dir)
    for exclude_pattern in (
        "Thursday|Friday|Saturday|Monday",
        "Friday|Monday",
        "Friday",
        "nothing",
    ):
        merged_df = merge_dumps(
            files_df.filter(~col("file_name").rlike(exclude_pattern)),
            lines_df,
            tmp_path,
        )
    assert_matches_sql(merged_df, load_sql("merge_snapshot_orders"), small_dir)


def test_single_site_merge_touches_only_its_partition(spark, awkward_dir, tmp_path):
    files_df, lines_df = read_backup_tables(spark, awkward_dir)
    merge_dumps(
        files_df.filter("site_id != 1 OR day(modified_at) < 9"), lines_df, tmp_path
    )
    with partitions_used(tmp_path / "orders") as (read, written):
        merge_dumps(files_df, lines_df, tmp_path)
    assert read[0] == written == {"1"}


def test_incremental_loads_are_idempotent_and_match_full_load(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "order_entries")
    load_no = pmod(F.hash("created_at"), 3)
    was_merged = [
        merge_load(lines_df.filter(load_no == number), number, tmp_path / "stepwise")
        for number in (0, 2, 2, 1, 0)
    ]
    assert was_merged == [True, True, False, True, False]
    merge_load(lines_df, 0, tmp_path / "at_once")
    incremental_df, full_load_df = (
        usage_summary(spark, tmp_path / name).read().drop("last_load")
        for name in ("stepwise", "at_once")
    )
    assert collect_row_counts(incremental_df) == collect_row_counts(full_load_df)


def test_quarantine_preserves_all_rows_and_counts_violations_per_rule(
    spark, awkward_dir, tmp_path
):
    tables = read_billing_tables(spark, awkward_dir)
    dataset = quarantine_order_lines(tables, DEFAULT_SETTINGS, tmp_path)
    quarantined_df = dataset.table("quarantined")
    assert collect_row_counts(dataset.table("accepted")) + collect_row_counts(
        quarantined_df.drop("reasons")
    ) == collect_row_counts(tables["order_entries"])
    violation_counts = Counter(
        rule for row in quarantined_df.collect() for rule in row.reasons.split(",")
    )
    assert (
        dict(collect_rows(dataset.table("rule_counts"))) == violation_counts
        and len(violation_counts) == 7
    )


def test_fact_table_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, awkward_dir, empty_dir, tmp_path
):
    facts_df = write_billing_facts(
        read_billing_tables(spark, awkward_dir), DEFAULT_SETTINGS, tmp_path
    )
    months = {row.month_start for row in facts_df.collect()}
    assert None in months and len(list(tmp_path.rglob("month_start=*"))) == len(months)
    assert (
        write_billing_facts(
            read_billing_tables(spark, empty_dir), DEFAULT_SETTINGS, tmp_path
        ).count()
        == 0
    )
