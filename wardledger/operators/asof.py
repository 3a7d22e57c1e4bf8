"""A forward as-of join that avoids pairwise row comparisons."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, desc, explode, last, lit, struct, when

from wardledger.functions.periods import time_bucket
from wardledger.operators.reshape import union_all
from wardledger.operators.skew import SALT, plan_salting


def join_next(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left join each row to the first event for its ``key`` at or after ``time_col``, within ``tolerance``.

    ``events_df`` must be unique by key and ``event_time_col``. Time is bucketed by ``tolerance``,
    and each event is assigned to its own bucket and the previous one. Each bucket is scanned in
    descending time order, filling rows from the last event seen. This shuffles ``df`` once and
    avoids sorting a key's entire history in one task. Buckets that are still skewed are salted.
    """
    event_cols = [name for name in events_df.columns if name != key]
    event_bucket = time_bucket(event_time_col, tolerance)
    candidates_df = events_df.filter(
        col(key).isNotNull() & col(event_time_col).isNotNull()
    ).select(
        key,
        col(event_time_col).alias(time_col),
        explode(array(event_bucket - 1, event_bucket)).alias("_slot"),
        struct(*event_cols).alias("_event"),
    )
    bucketed_df = df.withColumn("_slot", time_bucket(time_col, tolerance))
    salting = plan_salting(bucketed_df, [key, "_slot"])

    is_left_row = col("_event").isNull()
    descending_window = (
        Window.partitionBy(key, "_slot", SALT)
        .orderBy(desc(time_col), is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_tolerance = col("_next")[event_time_col] - col(time_col) <= lit(tolerance)
    return (
        union_all([salting.spread(bucketed_df), salting.copy(candidates_df)])
        .withColumn("_next", last("_event", ignorenulls=True).over(descending_window))
        .filter(is_left_row)
        .select(
            *df.columns,
            *[when(in_tolerance, col("_next")[name]).alias(name) for name in event_cols]
        )
    )
