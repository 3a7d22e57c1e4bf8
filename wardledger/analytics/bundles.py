"""Frequent itemset mining for services that are billed together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    try_divide,
)

from wardledger.functions.billing import is_live
from wardledger.functions.periods import day_of
from wardledger.sources.scratch import materialize, temporary_folder


def frequent_service_bundles(
    order_entries: DataFrame,
    min_support: Fraction = Fraction(5, 1000),
    min_visits: int = 5,
) -> DataFrame:
    """Find sets of two or more services that meet ``min_support`` and ``min_visits``, using FP-growth.

    A visit is one patient on one day. Services are deduplicated within each visit, so basket size
    is bounded by the service catalogue regardless of the number of order lines.
    """
    baskets = (
        order_entries.filter(is_live())
        .dropna(subset=["patient_id", "service_id", "order_date"])
        .groupBy("patient_id", day_of("order_date"))
        .agg(collect_set("service_id").alias("items"))
    )
    with temporary_folder(order_entries.sparkSession, "baskets") as scratch_dir:
        baskets = materialize(baskets.select("items"), "baskets", scratch_dir)
        total_visits = baskets.count()
        bundles = _mine_frequent_itemsets(
            baskets, needed=max(math.ceil(min_support * total_visits), min_visits)
        )
        bundles = materialize(bundles, "bundles")
    return bundles.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("service_ids"),
        size("items").alias("bundle_size"),
        col("freq").alias("visits"),
        try_divide("freq", lit(total_visits)).alias("support"),
    )


def _mine_frequent_itemsets(baskets: DataFrame, needed: int) -> DataFrame:
    """Return sets of two or more ``items`` that occur in at least ``needed`` baskets, with their ``freq``."""
    is_multi_item = size("items") > 1
    candidates = baskets.filter(is_multi_item)
    basket_count = candidates.count()
    if basket_count < needed:
        return candidates.withColumn("freq", lit(0).cast("long")).limit(0)
    # Subtract 0.5 so that floating-point error cannot change the minimum count derived from minSupport.
    return (
        FPGrowth(minSupport=(needed - 0.5) / basket_count)
        .fit(candidates)
        .freqItemsets.filter(is_multi_item)
    )
