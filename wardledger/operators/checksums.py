"""Compare two copies of a set of tables by checksum, without shuffling their rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from wardledger.operators.reshape import union_all

IDENTICAL = "identical"


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns in a row."""
    columns = [col(f"`{name.replace('`', '``')}`") for name in df.columns]
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    return xxhash64(*columns, *[column.isNull() for column in columns])


def checksum(df: DataFrame) -> Column:
    """Return an order-independent aggregate that sums all row hashes, giving 0 for empty input."""
    return coalesce(F.sum(row_hash(df).cast("decimal(20,0)")), lit(0))


def compare_copies(
    source: Mapping[str, DataFrame], target: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``original_rows``, ``copied_rows`` and a comparison ``status`` per ``table_name``.

    The status is the first match among ``missing`` (only in the source), ``unexpected`` (only in the
    target), ``other_columns``, ``other_rows`` and ``identical``. Row order and file format are ignored.
    """
    sides = {"original": source, "copy": target}
    summaries_df = union_all(
        _summary(df, side).withColumn("table_name", lit(name))
        for side, tables in sides.items()
        for name, df in tables.items()
    )
    expected, actual = (F.max(side) for side in sides)
    status = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .when(actual["columns"] != expected["columns"], "other_columns")
        .when(actual != expected, "other_rows")
        .otherwise(IDENTICAL)
    )
    return summaries_df.groupBy("table_name").agg(
        expected["rows"].alias("original_rows"),
        actual["rows"].alias("copied_rows"),
        status.alias("status"),
    )


def _summary(df: DataFrame, output_col: str) -> DataFrame:
    """Return a single row with a struct of the table's schema, row count and checksum."""
    summary = struct(
        lit(df.schema.simpleString()).alias("columns"),
        count("*").alias("rows"),
        checksum(df).alias("checksum"),
    )
    return df.agg(summary.alias(output_col))
