"""The staging database, which exposes only the latest load's tables in the catalog."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardledger.sources.datasets import Dataset, write_dataset
from wardledger.sources.files import absolute_path


def replace_staging(
    tables: Mapping[str, DataFrame],
    folder: str,
    database: str,
    properties: Mapping[str, Any] | None = None,
) -> Dataset:
    """Drop and reload all staging tables, so that no report reads a previous load.

    Afterwards ``spark.table("<database>.<name>")`` reads each of ``tables`` from ``folder``. During
    the load, or after a failed one, the database is empty rather than a mix of old and new tables.
    """
    tables = dict(tables)
    clear_database(SparkSession.active(), database, folder)
    return register_tables(write_dataset(tables, folder, properties), database)


def working_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return all tables in the staging database, keyed by name."""
    return {
        name: spark.table(_qualified_name(database, name))
        for name in _table_names(spark, database)
    }


def clear_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the staging database if it does not exist, and drop all its tables from the catalog.

    Staging tables are external, so dropping them deletes no files. A database containing any other
    table type is assumed to belong to another application and raises `ValueError`.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    location = absolute_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    existing_tables = [
        _qualified_name(database, name) for name in _table_names(spark, database)
    ]
    non_external = [
        name
        for name in existing_tables
        if spark.catalog.getTable(name).tableType != "EXTERNAL"
    ]
    if non_external:
        raise ValueError(
            f"{database} is not a working database: it holds {', '.join(non_external)}"
        )
    for name in existing_tables:
        spark.sql(f"DROP TABLE {name}")


def register_tables(dataset: Dataset, database: str) -> Dataset:
    """Register a dataset's tables as external tables in a freshly cleared staging database."""
    spark = dataset.spark
    for name in dataset.row_counts:
        # The catalog would resolve a relative path against the warehouse, unlike readers and writers.
        path = absolute_path(spark, dataset.path(name))
        spark.catalog.createTable(
            _qualified_name(database, name), path, "parquet", dataset.schema(name)
        )
    return dataset


def _table_names(spark: SparkSession, database: str) -> list[str]:
    tables_df = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    )
    return [row.tableName for row in tables_df.collect() if not row.isTemporary]


def _qualified_name(database: str, table: str) -> str:
    return f"`{database}`.`{table.replace('`', '``')}`"
