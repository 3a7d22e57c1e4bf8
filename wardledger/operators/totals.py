"""Grouped sums and total rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from wardledger.functions.billing import zero_if_null
from wardledger.sources.tables import BillingTables


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


def column_totals(
    df: DataFrame, tables: BillingTables, totals: Mapping[str, str]
) -> DataFrame:
    """Return one row of sums per site, defaulting to 0. ``totals`` maps output names to source columns."""
    return tables.per_site(df, *_sums(totals))


def with_total_row(
    df: DataFrame, tables: BillingTables, totals: Mapping[str, str]
) -> DataFrame:
    """Append `column_totals` to ``df``, with nulls in the other columns. Input rows must be distinct.

    Unlike a rollup, this sums distinct counts as displayed and emits a total row even for empty input.
    Unlike a union, it evaluates ``df`` once, by exploding each row into a detail group and a total group.
    """
    detail_cols = df.drop(*tables.site_keys).columns
    exploded_df = df.withColumn("_own", explode(array(struct(detail_cols), lit(None))))
    summed_df = (
        tables.padded(exploded_df).groupBy(tables.by("_own")).agg(*_sums(totals))
    )

    def build_output_column(name: str) -> Column:
        total = col(name) if name in totals else None
        detail_value = col("_own")[name] if name in detail_cols else None
        return when(col("_own").isNull(), total).otherwise(detail_value).alias(name)

    return summed_df.select(
        tables.by(*map(build_output_column, dict.fromkeys([*detail_cols, *totals])))
    )


def _sums(totals: Mapping[str, str]) -> list[Column]:
    return [
        zero_if_null(F.sum(source_col)).alias(name)
        for name, source_col in totals.items()
    ]
