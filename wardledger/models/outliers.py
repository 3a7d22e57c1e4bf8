"""Detect anomalous order lines and rank them for audit.

Baselines are frequency counts of three features (``trait`` in the output): quantity magnitude, charge
relative to the nearest tariff, and fraction paid. Each feature is scored by its surprisal in bits
within a peer group: the same service for quantity and charge, and the same cashier for payment.
Counts are exact and, unlike means and variances, robust to the outliers themselves.

Most lines repeat the same few amounts, so fitting and scoring run on distinct billing patterns.
Only flagged patterns are joined back to individual lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    floor,
    greatest,
    inline,
    lit,
    log10,
    log2,
    struct,
    try_divide,
    when,
)

from wardledger.audits.order_lines import with_tariff_gap
from wardledger.functions.billing import is_live, line_balance
from wardledger.operators.joins import with_service
from wardledger.operators.ordered import with_rank
from wardledger.operators.skew import lookup_join
from wardledger.schemas import MONEY_TOTAL
from wardledger.sources.datasets import Dataset, open_dataset, writing_dataset
from wardledger.sources.scratch import materialize, temporary_folder
from wardledger.sources.tables import BillingTables

# Grouping key of a billing pattern. Lines with the same key get the same score.
PATTERN = ("service_id", "cashier", "quantity", "full_price", "amount_paid")
# Column that defines the peer group for each feature.
PEER_GROUP_KEYS = {
    "quantity": "service_id",
    "charge": "service_id",
    "payment": "cashier",
}
# Minimum surprisal for reporting a feature as a reason: a frequency of about 1 in 64 peers or lower.
REASON_BITS = 6


def _trait_labels() -> dict[str, Column]:
    """Bucket each feature into a short label, using a log2 scale to keep cardinality low."""

    def bucketise(value: Column) -> Column:
        return (
            when(value > 0, concat(lit("2^"), floor(log2(value) + 0.5).cast("string")))
            .when(value == 0, "zero")
            .when(value < 0, "negative")
            .otherwise("missing")
        )

    billed = col("full_price")
    paid = col("amount_paid")
    gap = col("tariff_gap")
    # Without a tariff there is no expected charge, so the ratio falls back to the unit price.
    expected = coalesce(billed - gap, col("quantity")).cast("double")
    return {
        "quantity": bucketise(col("quantity")),
        "charge": when(gap == 0, "on tariff").otherwise(
            bucketise(try_divide(billed, expected))
        ),
        "payment": when(paid == billed, "in full")
        .when((paid > 0) & (paid < billed), "in part")
        .otherwise(bucketise(try_divide(paid, billed.cast("double")))),
    }


def _peer_group_key(feature: str) -> Column:
    """Build a null-safe join key for a feature's peer group."""
    return array(col(PEER_GROUP_KEYS[feature]).cast("string"))


def billing_patterns(tables: BillingTables) -> DataFrame:
    """Count non-voided ``lines`` per pattern, and add ``tariff_gap`` and a ``<feature>_label`` per feature."""
    patterns = (
        tables["order_entries"]
        .filter(is_live())
        .groupBy(*PATTERN)
        .agg(count("*").alias("lines"))
    )
    labels = {f"{feature}_label": label for feature, label in _trait_labels().items()}
    return with_tariff_gap(patterns, tables, "left").withColumns(labels)


def fit_baselines(patterns: DataFrame) -> DataFrame:
    """Compute the count of ``lines`` and surprisal (``surprise``) per ``trait``, ``peers`` and ``label``."""

    def build_feature_struct(feature: str) -> Column:
        label = col(f"{feature}_label").alias("label")
        return struct(
            lit(feature).alias("trait"), _peer_group_key(feature).alias("peers"), label
        )

    peer_lines = F.sum("lines").over(Window.partitionBy("trait", "peers"))
    return (
        patterns.select(
            inline(array(*map(build_feature_struct, PEER_GROUP_KEYS))), "lines"
        )
        .groupBy("trait", "peers", "label")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("surprise", log2(peer_lines / col("lines")))
    )


def score_patterns(patterns: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute ``surprise``, ``reasons``, ``amount_at_stake`` and the anomaly ``score`` for each pattern.

    The score is the total surprisal times log10(amount at stake + 10), so the larger amount ranks
    first among equally rare patterns.
    """
    for feature in PEER_GROUP_KEYS:
        baseline = baselines.filter(col("trait") == feature).select(
            "peers",
            col("label").alias(f"{feature}_label"),
            col("surprise").alias(f"{feature}_bits"),
        )
        patterns = patterns.withColumn("peers", _peer_group_key(feature)).join(
            baseline, ["peers", f"{feature}_label"]
        )
    bits = {feature: col(f"{feature}_bits") for feature in PEER_GROUP_KEYS}
    reasons = [
        when(surprisal >= REASON_BITS, f"unusual_{feature}")
        for feature, surprisal in bits.items()
    ]
    quantity_outlier_amount = when(bits["quantity"] >= REASON_BITS, F.abs("full_price"))
    at_stake = greatest(
        F.abs("tariff_gap"), F.abs(line_balance()), quantity_outlier_amount, lit(0)
    )
    total_surprisal = sum(bits.values())
    return patterns.select(
        struct(*PATTERN).alias("pattern"),
        "tariff_gap",
        at_stake.cast(MONEY_TOTAL).alias("amount_at_stake"),
        total_surprisal.alias("surprise"),
        (total_surprisal * log10(at_stake + 10)).alias("score"),
        concat_ws(",", *reasons).alias("reasons"),
    )


def worklist(tables: BillingTables, scores: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the non-voided lines flagged by `score_patterns`, each with an ``audit_rank``."""
    lines = tables["order_entries"].filter(is_live()).drop("voided")
    flagged = scores.filter(col("reasons") != "").withColumn(
        "service_id", col("pattern.service_id")
    )
    flagged = materialize(
        with_service(flagged, tables, "left").drop("service_id"), "flagged", scratch_dir
    )
    flagged_lines = lookup_join(
        lines.withColumn("pattern", struct(*PATTERN)), flagged, ["pattern"], "inner"
    )
    ranked = with_rank(
        flagged_lines,
        [desc("score"), "pattern", *lines.columns],
        "audit_rank",
        scratch_dir,
    )
    return ranked.select(
        "audit_rank", *lines.columns, "service_name", *scores.drop("pattern").columns
    )


def audit_billing(tables: BillingTables, output_dir: str) -> Dataset:
    """Score all non-voided lines, and write the baselines (``norms``) and the audit ``worklist``."""
    spark = tables["order_entries"].sparkSession
    with temporary_folder(spark, "audit") as scratch_dir, writing_dataset(
        spark, output_dir
    ) as writer:
        patterns = materialize(billing_patterns(tables), "patterns", scratch_dir)
        baselines = writer.add("norms", fit_baselines(patterns))
        writer.add(
            "worklist",
            worklist(tables, score_patterns(patterns, baselines), scratch_dir),
        )
    return open_dataset(spark, output_dir)
