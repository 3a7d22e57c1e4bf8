"""Helpers for inspecting Spark results and comparing them with reference SQL run in DuckDB."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wardledger.sources.upserts import UpsertTable

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return Spark-style dtypes and the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        rows = connection.execute(sql).fetchall()
        dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in connection.description
        ]
    return dtypes, rows


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def collect_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_rows(df))


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the ``with`` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


@contextmanager
def partitions_used(folder: Path) -> Iterator[tuple[list[set[str]], set[str]]]:
    """Track which partitions of an upsert table each read opens and, on exit, which have new files."""
    partitions_read = []
    partitions_written = set()
    original_stored = UpsertTable._stored

    def record_read(table: UpsertTable, step: dict, versions: dict) -> DataFrame:
        if table.folder == str(folder):
            partitions_read.append(set(versions))
        return original_stored(table, step, versions)

    existing_files = set(folder.glob("rows/*/*/*.parquet"))
    with patch.object(UpsertTable, "_stored", record_read):
        yield partitions_read, partitions_written
    partitions_written.update(
        path.parts[-3].split("=")[1]
        for path in set(folder.glob("rows/*/*/*.parquet")) - existing_files
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def assert_same_tables(
    actual: Mapping[str, DataFrame], expected: Mapping[str, DataFrame]
) -> None:
    """Assert that table names, dtypes and rows match, ignoring row order."""
    assert set(actual) == set(expected)
    for name, expected_df in expected.items():
        assert actual[name].dtypes == expected_df.dtypes, name
        assert collect_row_counts(actual[name]) == collect_row_counts(expected_df), name


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the SQL result, with a tolerance for floats."""
    dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == dtypes
    actual = collect_rows(df)
    float_indices = [
        index for index, (_, dtype) in enumerate(dtypes) if dtype == "double"
    ]

    def get_row_key(row: tuple) -> tuple:
        return (
            tuple(
                value for index, value in enumerate(row) if index not in float_indices
            )
            if float_indices
            else row
        )

    actual_keys = Counter(map(get_row_key, actual))
    expected_keys = Counter(map(get_row_key, expected))
    unexpected = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    message = f"{len(unexpected)} surplus {unexpected[:3]}, {len(missing)} missing {missing[:3]}"
    assert not unexpected and not missing, message
    if ordered:
        assert list(map(get_row_key, actual)) == list(map(get_row_key, expected))
    expected_by_key = (
        {get_row_key(row): row for row in expected} if float_indices else {}
    )
    for row in actual if float_indices else []:
        for index in float_indices:
            value, expected_value = row[index], expected_by_key[get_row_key(row)][index]
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-9, abs_tol=1e-7
            ), (row, expected_value)
