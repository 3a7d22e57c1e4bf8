"""Order line audits: validation, duplicates, unmatched reversals, off-tariff billing and late entry."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    datediff,
    find_in_set,
    greatest,
    least,
    lit,
    nullif,
    struct,
    transform,
    when,
)

from wardledger.functions.billing import is_live, money_total, zero_if_null
from wardledger.functions.periods import day_of, period_start, timestamp_ntz_literal
from wardledger.operators.joins import live_tariffs
from wardledger.operators.ordered import histogram_percentile, with_cumulative_counts
from wardledger.operators.skew import lookup_join
from wardledger.schemas import MONEY_TOTAL
from wardledger.settings import ReportSettings
from wardledger.sources.datasets import Dataset, open_dataset, writing_dataset
from wardledger.sources.scratch import materialize, temporary_folder
from wardledger.sources.tables import BillingTables


def _validation_rules(settings: ReportSettings) -> dict[str, Column]:
    """Map each rule name to its failure condition, in the order that failure reasons are listed."""
    numeric_cols = ("quantity", "full_price", "amount_paid")
    time_cols = ("order_date", "created_at")
    return {
        "unknown_patient": col("patient_id").isNull() | col("_is_stranger"),
        "unknown_service": col("_live_tariffs").isNull(),
        "no_live_tariff": col("_live_tariffs") == 0,
        "missing_value": greatest(
            *[col(name).isNull() for name in (*numeric_cols, *time_cols)]
        ),
        "negative_value": least(*numeric_cols) < 0,
        "future_date": greatest(*time_cols)
        >= timestamp_ntz_literal(settings.today + timedelta(days=1)),
        "bad_void_flag": col("voided").isNull() | ~col("voided").isin(0, 1),
    }


def validate_order_lines(
    tables: BillingTables, settings: ReportSettings, scratch_dir: str | None = None
) -> DataFrame:
    """Return all order lines, including voided ones, with their failure ``reasons`` (null if valid).

    Lines are joined to the unknown patient ids rather than to all known ones. The unknown ids come
    from a single-column scan and are normally few, which avoids shuffling the lines themselves.
    The result reads them from ``scratch_dir``, which defaults to the shared scratch folder.
    """
    lines = tables["order_entries"]
    unknown_ids = (
        lines.select("patient_id")
        .distinct()
        .join(tables["patient"], "patient_id", "anti")
    )
    unknown_ids = materialize(
        unknown_ids.withColumn("_is_stranger", lit(True)), "strangers", scratch_dir
    )
    tariff_counts = (
        live_tariffs(tables)
        .groupBy("service_id")
        .agg(count("*").alias("_live_tariffs"))
    )
    services = (
        tables["services"]
        .select("service_id")
        .join(tariff_counts, "service_id", "left")
    )
    services = materialize(
        services.fillna({"_live_tariffs": 0}), "services", scratch_dir
    )

    joined = lookup_join(
        lookup_join(lines, services, ["service_id"]), unknown_ids, ["patient_id"]
    )
    reasons = concat_ws(
        ",",
        *[when(failed, rule) for rule, failed in _validation_rules(settings).items()]
    )
    return joined.select(*lines.columns, nullif(reasons, lit("")).alias("reasons"))


def quarantine_order_lines(
    tables: BillingTables, settings: ReportSettings, folder: str
) -> Dataset:
    """Split the order lines into the tables ``accepted`` and ``quarantined`` in one pass.

    A third table, ``rule_counts``, has the number of ``lines`` that fail each ``rule``.
    """
    lines = tables["order_entries"]
    spark = lines.sparkSession
    properties = {"as_of": settings.as_of}
    target_table = when(col("reasons").isNull(), "accepted").otherwise("quarantined")
    columns_by_table = {
        "accepted": lines.columns,
        "quarantined": [*lines.columns, "reasons"],
    }
    counts = [
        count_if(find_in_set(lit(rule), "reasons") > 0).alias(rule)
        for rule in _validation_rules(settings)
    ]

    with temporary_folder(spark, "rules") as scratch_dir, writing_dataset(
        spark, folder, properties
    ) as writer:
        validated = validate_order_lines(tables, settings, scratch_dir)
        writer.add_routed(
            validated.withColumn("verdict", target_table), "verdict", columns_by_table
        )
        writer.add(
            "rule_counts",
            writer.table("quarantined").agg(*counts).unpivot([], None, "rule", "lines"),
        )
    return open_dataset(spark, folder)


def find_duplicate_order_lines(order_entries: DataFrame) -> DataFrame:
    """Return one row per group of duplicate live lines, with the excess amount billed."""
    key_cols = ["patient_id", "service_id", "order_date"]
    return (
        order_entries.filter(is_live())
        .dropna(subset=key_cols)
        .groupBy(*key_cols, "quantity", "full_price")
        .agg(
            count("*").alias("copies"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .filter(col("copies") > 1)
        .withColumn(
            "excess_billed", (col("full_price") * (col("copies") - 1)).cast(MONEY_TOTAL)
        )
    )


def unmatched_reversals(order_entries: DataFrame) -> DataFrame:
    """Find cases where a patient's live reversals outnumber the matching charges.

    A reversal is a line with a negative price. It cancels a charge with the same patient, service and
    absolute amount, on any date. Reversals are rare, so they are aggregated first and used to filter charges.
    """
    join_keys = ["patient_id", "service_id", "amount"]
    lines = (
        order_entries.filter(is_live())
        .withColumn("amount", F.abs("full_price"))
        .dropna(subset=join_keys)
    )
    reversals = (
        lines.filter(col("full_price") < 0)
        .groupBy(join_keys)
        .agg(
            count("*").alias("reversals"), F.max("created_at").alias("last_reversed_at")
        )
    )
    reversals = materialize(reversals, "reversals")
    charges = lookup_join(
        lines.filter(col("full_price") > 0).select(join_keys),
        reversals,
        join_keys,
        "semi",
    )
    charge_counts = charges.groupBy(join_keys).agg(count("*").alias("charges"))
    excess = col("reversals") - col("charges")
    return (
        reversals.join(charge_counts, join_keys, "left")
        .fillna({"charges": 0})
        .filter(excess > 0)
        .withColumn("excess_reversed", (col("amount") * excess).cast(MONEY_TOTAL))
    )


def with_tariff_gap(
    charges: DataFrame, tables: BillingTables, how: str = "inner"
) -> DataFrame:
    """Add ``tariff_gap``: ``full_price`` minus the nearest charge for ``quantity`` at a live tariff.

    Ties go to the lower charge. Each service's prices are joined as a single array to avoid
    fan-out. The default inner join drops rows whose service has no price.
    """
    prices = live_tariffs(tables).dropna(subset="price").groupBy("service_id")
    price_lists = prices.agg(collect_set("price").alias("_prices"))

    def build_candidate(price: Column) -> Column:
        charge = col("quantity") * price
        return struct(
            F.abs(col("full_price") - charge).alias("distance"), charge.alias("charge")
        )

    gap = col("full_price") - array_min(transform("_prices", build_candidate)).charge
    return (
        charges.join(price_lists, "service_id", how)
        .withColumn("tariff_gap", gap)
        .drop("_prices")
    )


def off_tariff_billing(tables: BillingTables) -> DataFrame:
    """Count each service's live charges on, over and under tariff, and total the differences."""
    charges = (
        tables["order_entries"]
        .filter(is_live() & (col("quantity") > 0) & (col("full_price") > 0))
        .groupBy("service_id", "quantity", "full_price")
        .agg(count("*").alias("lines"))
    )
    gap = col("tariff_gap")
    line_count = col("lines")
    return (
        with_tariff_gap(charges, tables)
        .groupBy("service_id")
        .agg(
            F.sum(line_count).alias("checked_lines"),
            _count_lines_where(gap == 0).alias("on_tariff_lines"),
            _count_lines_where(gap > 0).alias("over_lines"),
            _count_lines_where(gap < 0).alias("under_lines"),
            money_total(gap * line_count, where=gap > 0).alias("overcharged"),
            money_total(-gap * line_count, where=gap < 0).alias("undercharged"),
        )
    )


def late_entry_profile(order_entries: DataFrame) -> DataFrame:
    """Summarize entry lag in days per order month and cashier, including voided lines.

    Lines are pre-aggregated by lag, so the exact percentile is computed from a small histogram.
    """
    group_cols = ["month_start", "cashier"]
    order_month = period_start("order_date", "month")
    lag_days = datediff(day_of("created_at"), day_of("order_date"))
    in_other_month = period_start("created_at", "month") != order_month
    histogram = (
        order_entries.dropna(subset=["order_date", "created_at"])
        .groupBy(order_month.alias("month_start"), "cashier", lag_days.alias("lag"))
        .agg(
            count("*").alias("lines"),
            money_total("full_price", where=in_other_month).alias("shifted"),
        )
    )
    return (
        with_cumulative_counts(histogram, group_cols, "lag", "lines")
        .groupBy(group_cols)
        .agg(
            F.sum("lines").alias("order_lines"),
            _count_lines_where(col("lag") > 0).alias("late_lines"),
            _count_lines_where(col("lag") < 0).alias("early_lines"),
            F.max("lag").alias("max_lag_days"),
            histogram_percentile("lag", 99).alias("p99_lag_days"),
            money_total("shifted").alias("billed_in_other_month"),
        )
    )


def _count_lines_where(condition: Column) -> Column:
    return zero_if_null(F.sum(when(condition, col("lines"))))
