"""Tests for restoring whole columns. All dumps are synthetic, and some are intentionally malformed."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, spark_partition_id

from tests.comparison import collect_row_counts
from wardledger.dumps.tuples import parse_insert_lines
from wardledger.schemas import SCHEMAS


def dump(spark, lines):
    return spark.createDataFrame(
        [(1, *line) for line in enumerate(lines, start=1)], SCHEMAS["dump_lines"]
    )


def date_or_none(year, month, day):
    try:
        return date(year, month, day)
    except ValueError:
        return None


CAST_CASES = {
    "int": {
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "-2147483648": -(2**31),
        "-0": 0,
        "1.0": None,
    },
    "bigint": {
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "9" * 50: None,
        "0" * 50 + "7": 7,
        " 1": None,
    },
    "decimal(4,2)": {
        "99.99": Decimal("99.99"),
        "100": None,
        "-0001.5": Decimal("-1.5"),
        "1.234": None,
    },
    "date": {
        f"{year:04}-{month:02}-{day:02}": date_or_none(year, month, day)
        for year in (0, 1, 1900, 2000, 2023, 2024, 9999)
        for month in range(14)
        for day in range(33)
    },
    "timestamp_ntz": {
        "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2024-02-29 24:00:00": None,
        "2024-02-29 23:59:60": None,
        "2024-02-29 00:00:00.1234567": None,
        "": None,
    },
}


def test_large_dump_is_evenly_partitioned_despite_skewed_file_sizes(spark, tmp_path):
    line_text = concat(
        lit("INSERT INTO `services` VALUES (1,'"), repeat(lit("x"), 4000), lit("');")
    )
    lines_df = spark.range(10_000, numPartitions=1).select(lit(1), "id", line_text)
    lines_df = lines_df.toDF(*SCHEMAS["dump_lines"].names)
    num_files = spark.sparkContext.defaultParallelism
    lines_df.filter(col("line_no") >= num_files).write.mode("append").parquet(
        str(tmp_path)
    )
    lines_df.limit(num_files).write.mode("append").option(
        "maxRecordsPerFile", 1
    ).parquet(str(tmp_path))
    rows_per_task = collect_row_counts(
        parse_insert_lines(spark.read.parquet(str(tmp_path))).select(
            spark_partition_id()
        )
    )
    assert rows_per_task.total() == 10_000
    assert max(rows_per_task.values()) < 3000
