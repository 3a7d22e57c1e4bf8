"""Tests for loading, storing, rotating, staging and publishing tables."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, when

from tests.comparison import assert_same_tables, collect_row_counts, collect_rows
from wardledger import read_billing_tables
from wardledger.concurrency import run_concurrently
from wardledger.schemas import BILLING_SCHEMAS
from wardledger.sources.datasets import (
    IncompleteDataset,
    find_dataset,
    get_latest_dataset,
    open_dataset,
    write_dataset,
    writing_dataset,
)
from wardledger.sources.files import list_names
from wardledger.sources.scratch import (
    materialize,
    shared_folder,
    temporary_folder,
    tidy_run,
)
from wardledger.sources.staging import replace_staging, working_tables
from wardledger.sources.tables import SchemaError, conform_to_schema, read_table
from wardledger.sources.upserts import UpsertTable

WEDNESDAY = datetime(2024, 2, 7, 12)


def test_conform_casts_types_and_drops_extra_columns(spark):
    df = spark.sql(
        "SELECT 1 AS clerk, '7' AS PATIENT_ID, 0Y AS voided, "
        "TIMESTAMP '2017-10-15 00:30:00.5Z' AS date_created"
    )
    conformed_df = conform_to_schema(df, "patient")
    assert conformed_df.dtypes == [
        ("patient_id", "bigint"),
        ("voided", "int"),
        ("date_created", "timestamp_ntz"),
    ]
    assert collect_rows(conformed_df) == [
        (7, 0, datetime(2017, 10, 15, 0, 30, 0, 500000))
    ]


@pytest.mark.parametrize(
    "columns", ["'x' AS name", "array(1) AS service_id, 'x' AS name"]
)
def test_conform_error_names_missing_or_uncastable_column(spark, columns):
    with pytest.raises(SchemaError, match=r"services\.service_id"):
        conform_to_schema(spark.sql(f"SELECT {columns}"), "services")


@pytest.mark.parametrize("value", ["'seven'", "1.5"])
def test_conform_error_names_column_with_invalid_value(spark, value):
    with pytest.raises(PySparkException, match=r"services\.service_id"):
        conform_to_schema(
            spark.sql(f"SELECT {value} AS service_id, 'x' AS name"), "services"
        ).collect()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_dataset_round_trips_unchanged(spark, awkward_dir, tmp_path, file_format):
    tables = read_billing_tables(spark, awkward_dir)
    dataset = write_dataset(tables, tmp_path, file_format=file_format)
    assert_same_tables(dataset.tables(), tables)
    assert dataset.row_counts == {name: df.count() for name, df in tables.items()}


@pytest.mark.parametrize("name", ["", "..", "../elsewhere", "a/b", "*"])
def test_write_dataset_rejects_path_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        write_dataset({name: spark.range(1)}, tmp_path)


def test_write_dataset_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    write_dataset({"numbers": spark.range(3), "others": spark.range(1)}, tmp_path)
    assert write_dataset({"numbers": spark.range(2)}, tmp_path).row_counts == {
        "numbers": 2
    }
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_dataset_does_not_overwrite_untracked_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "numbers.parquet"))
    with pytest.raises(FileExistsError, match="numbers.parquet"):
        write_dataset({"numbers": spark.range(1)}, tmp_path)
    assert spark.read.parquet(str(tmp_path / "numbers.parquet")).count() == 3
    assert not (tmp_path / "_manifest.json").exists()


def test_routed_tables_keep_their_own_columns_even_when_empty(spark, tmp_path):
    df = spark.range(5).withColumns({"kind": lit("some"), "twice": col("id") * 2})
    columns_by_table = {"some": ["id"], "none": ["twice"]}
    with writing_dataset(spark, tmp_path) as writer:
        writer.add_routed(df, "kind", columns_by_table)
        writer.add("large", writer.table("some").filter(col("id") > 2))
        assert find_dataset(spark, tmp_path) is None
    dataset = open_dataset(spark, tmp_path)
    assert dataset.row_counts == {"some": 5, "none": 0, "large": 2}
    assert {
        name: (table_df.columns, table_df.count())
        for name, table_df in dataset.tables().items()
    } == {
        "some": (["id"], 5),
        "none": (["twice"], 0),
        "large": (["id"], 2),
    }


def test_truncated_manifest_marks_dataset_incomplete(spark, tmp_path):
    (tmp_path / "Monday").mkdir()
    # Simulate a writer that crashed partway through writing the manifest.
    (tmp_path / "Monday" / "_manifest.json").write_text('{"state": "complete", "form')
    with pytest.raises(IncompleteDataset):
        get_latest_dataset(spark, tmp_path)


def test_staging_database_contains_only_latest_load(spark, awkward_dir, tmp_path):
    tables = read_billing_tables(spark, awkward_dir)
    staging_dir = tmp_path / "it's staging"
    replace_staging(
        {"receipts": spark.range(2), "old_receipts": spark.range(1)},
        staging_dir,
        "refreshed",
    )
    replace_staging(tables, staging_dir, "refreshed")
    assert set(working_tables(spark, "refreshed")) == set(BILLING_SCHEMAS)
    assert collect_row_counts(
        spark.sql("SELECT * FROM refreshed.receipts")
    ) == collect_row_counts(tables["receipts"])


def test_replace_staging_rejects_database_with_managed_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE precious LOCATION '{tmp_path / 'precious'}'")
    spark.range(3).write.saveAsTable("precious.numbers")
    with pytest.raises(ValueError, match="not a working database"):
        replace_staging({"others": spark.range(1)}, tmp_path / "staging", "precious")
    assert spark.table("precious.numbers").count() == 3


def test_upserts_match_reference_dict_across_generations(spark, tmp_path):
    table, expected = UpsertTable(spark, str(tmp_path), ["key"], steps_per_copy=2), {}
    batches = [
        {1: 10, None: 5},
        {1: 11, 2: 20},
        {2: None, 3: 30},
        {None: 6},
        {2: 21, 9: None},
        {1: None},
    ]
    for step, changes in enumerate(batches):
        changes_df = spark.createDataFrame(list(changes.items()), "key int, value int")
        assert table.upsert(
            changes_df, f"step/{step}", delete_where=col("value").isNull()
        )
        assert not table.upsert(changes_df, f"step/{step}")
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert collect_row_counts(table.read()) == Counter(expected.items())
    assert collect_rows(
        table.read(matching=spark.createDataFrame([(None,), (1,)], "key int"))
    ) == [(None, 6)]
    assert len(list(tmp_path.glob("rows/*/_turn=*"))) == 4


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), ["id"], steps_per_copy=2, partition=col("id") % 3
    )
    table.upsert(spark.range(9).withColumn("value", lit(0)), "all")
    unaffected_files = set(tmp_path.glob("rows/_part=[12]/*/*"))
    for value in range(1, 6):
        table.upsert(spark.range(1).withColumn("value", lit(value)), f"step-{value}")
    assert set(tmp_path.glob("rows/_part=[12]/*/*")) == unaffected_files != set()
    assert all(
        "_part=0" in unquote(path)
        for path in table.read(matching=spark.range(1)).inputFiles()
    )
    assert sorted(collect_rows(table.read())) == [
        (0, 5),
        *[(key, 0) for key in range(1, 9)],
    ]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2).withColumn("value", lit(Decimal(1))), "first")
    with pytest.raises(PySparkException):
        table.upsert(spark.range(4).withColumn("value", 1 / (col("id") - 3)), "second")
    assert table.step_count() == 1
    assert table.has_applied("first") and not table.has_applied("second")
    assert sorted(collect_rows(table.read())) == [(0, 1), (1, 1)]


def test_truncated_begin_marker_leaves_table_readable(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for step in range(2):
        table.upsert(spark.range(step, step + 1), f"step-{step}")
    # Simulate the third upsert crashing partway through writing its begin marker.
    (tmp_path / "._begun-0.json.crc").unlink()
    (tmp_path / "_begun-0.json").write_text('{"step": 2, "lab')
    assert table.read().count() == 2
    assert table.upsert(spark.range(2, 3), "step-2")
    assert table.read().count() == 3


def test_temporary_folder_is_created_in_shared_folder_and_removed_on_exit(spark):
    with temporary_folder(spark, "test") as temp_dir:
        parent, name = temp_dir.rsplit("/", 1)
        assert parent == shared_folder(spark).rstrip("/") and name in list_names(
            spark, parent
        )
    assert name not in list_names(spark, parent)


def test_tidy_run_removes_only_its_own_materialized_tables(spark):
    existing_names = set(list_names(spark, shared_folder(spark)))
    with pytest.raises(InterruptedError), tidy_run(spark), ThreadPoolExecutor(
        1
    ) as other_thread:
        own_tables = run_concurrently(
            lambda name: materialize(spark.range(2), name), ["first", "second"]
        )
        other_thread_df = other_thread.submit(
            materialize, spark.range(3), "foreign"
        ).result()
        assert [df.count() for df in own_tables.values()] == [2, 2]
        raise InterruptedError
    (remaining_name,) = set(list_names(spark, shared_folder(spark))) - existing_names
    assert "foreign" in remaining_name and other_thread_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(mock_spark)


def test_routed_rows_are_written_without_being_sorted(spark, tmp_path):
    df = spark.range(1000).withColumn(
        "kind", when(col("id") % 2 == 0, "even").otherwise("odd")
    )
    # A partitioned write sorts the rows within each task, but that sort is not in the DataFrame's plan.
    with patch.object(
        DataFrameWriter,
        "partitionBy",
        side_effect=AssertionError("rows would be sorted"),
    ):
        with writing_dataset(spark, tmp_path) as writer:
            writer.add_routed(df, "kind", {"even": ["id"], "odd": ["id"]})
    for first_id, table_df in enumerate(
        open_dataset(spark, tmp_path).tables().values()
    ):
        assert sorted(row.id for row in table_df.collect()) == list(
            range(first_id, 1000, 2)
        )
