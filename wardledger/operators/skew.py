"""Hot key detection and skew mitigation.

Most jobs aggregate before joining, which already removes skew. This module is for jobs that
must preserve every order line or dump line.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wardledger.operators.checksums import row_hash

SALT = "_salt"
# Keys below this fraction of the rows are never salted, which caps the number of hot keys at about 1000.
MIN_HOT_KEY_FRACTION = 0.001
# Buckets much smaller than an average task balance the load, even when several hash to the same task.
SALT_BUCKETS_PER_TASK = 16
# Sketches are pre-merged into this many groups, since a large scan produces too many for one task.
SKETCH_GROUPS = 512


def frequent_values(df: DataFrame, column: Column, min_share: float) -> DataFrame:
    """Return the non-null values whose estimated share of the rows exceeds ``min_share``.

    Each task builds a fixed-size frequent-items sketch and only the sketches are merged, so no rows
    are shuffled. The estimation error is below ``min_share / 4`` of the rows, regardless of row order.
    Returns ``value``, ``estimate`` and ``total``, the exact non-null count.
    """
    top_k = int(2 / min_share)
    max_items_tracked = lit(8 * top_k)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        df.filter(column.isNotNull())
        .withColumn("_group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("_group")
        .agg(
            call_function("approx_top_k_accumulate", column, max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        # Group by a constant: on empty input, a global aggregate would fail trying to merge zero sketches.
        .groupBy(lit(True))
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, lit(top_k)).alias(
                "top"
            ),
            F.sum("total").alias("total"),
        )
        .select(inline("top").alias("value", "estimate"), "total")
        .filter(col("estimate") > col("total") * min_share)
    )


@dataclass(frozen=True)
class SaltingPlan:
    """Splits each hot key's rows into salt buckets, for grouping or joining on the key and `SALT`.

    Attributes:
        pieces: Number of salt buckets for a row's key; 1 unless the key is hot.
        has_hot_keys: Whether any hot keys were detected.
    """

    pieces: Column
    has_hot_keys: bool = True

    def spread(self, df: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
        """Assign each row a salt bucket by hashing ``hash_cols``, which should vary within a key.

        Without ``hash_cols``, the salt is derived from row position, which also distributes exact
        duplicates. A retried task must produce the same buckets even if its input order changes,
        so hot-key rows are first sorted within each partition.
        """
        if not self.has_hot_keys:
            return df.withColumn(SALT, lit(0))
        if hash_cols:
            return df.withColumn(SALT, pmod(F.hash(*hash_cols), self.pieces))
        sorted_df = df.sortWithinPartitions(when(self.pieces > 1, row_hash(df)))
        return sorted_df.withColumn(
            SALT, pmod(F.hash(monotonically_increasing_id()), self.pieces)
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return df.withColumn(SALT, explode(sequence(lit(0), self.pieces - 1)))


def plan_salting(df: DataFrame, keys: Sequence[str]) -> SaltingPlan:
    """Build a salting plan by detecting hot keys, including null, in one pass over the key columns."""
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])
    total_buckets = SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = frequent_values(
        df, key_hash, max(1 / total_buckets, MIN_HOT_KEY_FRACTION)
    ).collect()
    if not hot_keys:
        return SaltingPlan(lit(1), has_hot_keys=False)
    hashes = [key.value for key in hot_keys]
    bucket_counts = [
        math.ceil(total_buckets * key.estimate / key.total) for key in hot_keys
    ]
    bucket_count_by_hash = map_from_arrays(lit(hashes), lit(bucket_counts))
    return SaltingPlan(
        when(key_hash.isin(hashes), bucket_count_by_hash[key_hash]).otherwise(1)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes())) <= plan.conf().autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Equivalent to a plain ``left``, ``inner``, ``semi`` or ``anti`` join. A small enough lookup table
    is broadcast, which avoids shuffling ``df``. Otherwise hot keys are salted, and only their rows
    in ``lookup_df`` are replicated. Adaptive query execution is not sufficient here: it does not split
    skewed partitions when ``lookup_df`` comes from a join or aggregation on the same keys.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot do a {how!r} join")
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), how)
    salting = plan_salting(df, keys)
    return (
        salting.spread(df, spread_by)
        .join(salting.copy(lookup_df), [*keys, SALT], how)
        .drop(SALT)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how far apart duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task. To limit skew, each Arrow
    batch is deduplicated first, which no built-in operator can do statelessly.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
