"""Helpers for unions, column renaming and date ranges."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from wardledger.functions.display import display_header


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_display_headers(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Rename columns to their display headers, leaving those in ``exclude`` unchanged."""
    excluded_cols = set(exclude)
    return df.toDF(
        *[
            name if name in excluded_cols else display_header(name)
            for name in df.columns
        ]
    )


def calendar(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(output_col)
    )
