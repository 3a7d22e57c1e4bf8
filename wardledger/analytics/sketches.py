"""Approximate aggregations using mergeable sketches, for when exact results need too costly a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from wardledger.functions.billing import debtor_id, is_live, money_sum
from wardledger.functions.periods import day_of, period_start
from wardledger.operators.skew import frequent_values


def patient_sketches(order_entries: DataFrame, precision: int = 14) -> DataFrame:
    """Count non-voided lines and build HyperLogLog patient and debtor sketches per service and order month.

    A sketch has ``2 ** precision`` registers; 14 gives a standard error of 0.8% in at most 16 kB.
    """
    return (
        order_entries.filter(is_live())
        .dropna(subset=["service_id", "order_date"])
        .groupBy("service_id", period_start("order_date", "month").alias("month_start"))
        .agg(
            count("*").alias("order_lines"),
            hll_sketch_agg("patient_id", precision).alias("patients"),
            hll_sketch_agg(debtor_id(), precision).alias("debtors"),
        )
    )


def estimate_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients and debtors per service and month, with subtotals, from `patient_sketches`."""
    grain = get(
        lit(["service_month", "service", "month", "all"]), grouping_id().cast("int")
    )
    estimates = sketches.cube("service_id", "month_start").agg(
        grain.alias("grain"),
        F.sum("order_lines").alias("order_lines"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        hll_sketch_estimate(hll_union_agg("debtors")).alias("approx_debtors"),
    )
    return estimates.select("grain", *estimates.drop("grain").columns)


def visit_cost_quantiles(order_entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate monthly quantiles of visit cost, the total billed to one patient on one day.

    Each quantile is an actual visit cost with a relative rank error of at most ``1 / accuracy``. The
    sketch uses floating point, so the exact amounts are looked up afterwards.
    """
    costs = (
        order_entries.filter(is_live())
        .dropna(subset=["patient_id", "order_date", "full_price"])
        .groupBy("patient_id", day_of("order_date").alias("day"))
        .agg(money_sum("full_price").alias("cost"))
        .select(period_start("day", "month").alias("month_start"), "cost")
    )
    percentiles = (50, 90, 99)
    cost_double = col("cost").cast("double")
    thresholds = percentile_approx(
        cost_double, [percentile / 100 for percentile in percentiles], accuracy
    )
    # Safe to broadcast: there is one row per calendar month regardless of input size.
    monthly_thresholds = broadcast(
        costs.groupBy("month_start").agg(thresholds.alias("marks"))
    )
    quantiles = [
        F.min(when(cost_double >= col("marks")[index], col("cost"))).alias(
            f"p{percentile}_cost"
        )
        for index, percentile in enumerate(percentiles)
    ]
    return (
        costs.join(monthly_thresholds, "month_start")
        .groupBy("month_start")
        .agg(
            count("*").alias("visits"),
            F.min("cost").alias("min_cost"),
            *quantiles,
            F.max("cost").alias("max_cost"),
        )
    )


def heavy_accounts(order_entries: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy-hitter patient IDs by their share of the lines with a non-null patient ID.

    The result includes every ID above ``share`` and none below ``share / 2``.
    """
    heavy_hitters = frequent_values(
        order_entries, col("patient_id"), min_share=0.75 * share
    )
    return heavy_hitters.toDF("patient_id", "approx_lines", "total_lines")
