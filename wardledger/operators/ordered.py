"""Order-dependent calculations that avoid sorting all of a key's rows in a single task."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from wardledger.functions.billing import zero_if_null
from wardledger.functions.periods import time_bucket
from wardledger.operators.reshape import union_all
from wardledger.sources.scratch import materialize


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    amount: Column,
    output_col: str,
    summed_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount`` per key, including the current row.

    Keys must be non-null, and ``order_col`` must be non-null and unique within a key. ``block`` splits
    the ordering into contiguous ranges, such as days. Each block is summed independently, then offset
    by the total of the key's preceding blocks. If ``df`` is already aggregated, pass its source as
    ``summed_from`` to calculate the block totals without recomputing ``df``.
    """
    block_keys = [*keys, "_block"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        (df if summed_from is None else summed_from)
        .groupBy(*keys, block.alias("_block"))
        .agg(F.sum(amount).alias("_amount"))
        .select(*block_keys, F.sum("_amount").over(offset_window).alias("_opening"))
        .filter(col("_opening") != 0)
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_block", block)
        .withColumn(output_col, F.sum(amount).over(block_window))
        .join(offsets_df, block_keys, "left")
        .select(
            *df.columns, (col(output_col) + zero_if_null("_opening")).alias(output_col)
        )
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, scratch_dir: str
) -> DataFrame:
    """Add a global row number, starting at 1, by sorting range partitions in parallel.

    The result reads from ``scratch_dir``. Tied rows get consecutive numbers and may span partitions.
    """
    # Generating the ID directly on a scan keeps this tie-breaker deterministic across task retries.
    indexed_df = materialize(df, "unranked", scratch_dir).withColumn(
        "_copy", monotonically_increasing_id()
    )
    sorted_df = indexed_df.repartitionByRange(*order_by, "_copy").sortWithinPartitions(
        *order_by, "_copy"
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(sorted_df.withColumns(position_cols), "ranges", scratch_dir)
    # Collects only one row per shuffle partition.
    stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )
    end_ranks = accumulate(row_count for _, row_count, _ in stats)
    offsets = pa.table(
        {
            "_range": pa.array(
                [partition_id for partition_id, _, _ in stats], pa.int32()
            ),
            "_shift": pa.array(
                [rank - max_id for rank, (_, _, max_id) in zip(end_ranks, stats)],
                pa.int64(),
            ),
        }
    )
    joined_df = sorted_df.join(df.sparkSession.createDataFrame(offsets), "_range")
    return joined_df.select(
        (col("_serial") + col("_shift")).alias(output_col), *df.columns
    )


def time_spans(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into one span (``started_at``, ``ended_at``, sums) per key and ``gap``-sized bucket.

    Events in a bucket are less than ``gap`` apart, so they always belong to the same session.
    This limits the input of `merge_spans` to a few rows per key and day, even for hot keys.
    """
    return (
        events_df.groupBy(*keys, time_bucket(time_col, gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *[F.sum(amount).alias(name) for name, amount in amounts.items()],
        )
        .drop("_slot")
    )


def merge_spans(
    df: DataFrame, keys: Sequence[str], gap: timedelta, amount_cols: Sequence[str]
) -> DataFrame:
    """Merge a key's spans that overlap or are at most ``gap`` apart, numbering them by ``session_no``."""
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(col("started_at") - max_prior_end <= lit(gap), 0).otherwise(
        1
    )
    return (
        df.withColumn("_opens", new_session_flag)
        .withColumn("session_no", F.sum("_opens").over(key_window).cast("int"))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in amount_cols],
        )
    )


def find_serial_gaps(df: DataFrame, keys: Sequence[str], serial_col: str) -> DataFrame:
    """Find missing ranges (``gap_start``, ``gap_end``) in each key's non-negative 64-bit serial numbers.

    Adjacent values are compared within blocks of 4096 serials, then block boundaries are compared within
    progressively larger blocks. Four levels cover 63 bits, and no window partition exceeds 2**17 rows.
    """
    ranges_df = (
        df.select(*keys, col(serial_col).alias("low"))
        .distinct()
        .withColumn("high", col("low"))
    )
    gap_dfs = []
    for bits in (12, 29, 46, 63):
        blocks_df = ranges_df.withColumn("_block", shiftright("low", bits))
        previous_high = lag("high").over(
            Window.partitionBy(*keys, "_block").orderBy("low")
        )
        gap_cols = [
            (previous_high + 1).alias("gap_start"),
            (col("low") - 1).alias("gap_end"),
        ]
        gap_dfs.append(blocks_df.select(*keys, *gap_cols))
        ranges_df = blocks_df.groupBy(*keys, "_block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all(gap_dfs).filter(col("gap_start") <= col("gap_end"))


def with_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the counts that `histogram_percentile` needs to a histogram with one row per key and value."""
    key_window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "_up_to": F.sum(count_col).over(key_window.orderBy(value_col)),
            "_all": F.sum(count_col).over(key_window),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` % of rows at or below it."""
    return F.min(when(col("_up_to") * 100 >= col("_all") * percent, col(value_col)))
