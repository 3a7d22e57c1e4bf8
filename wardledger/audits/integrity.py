"""Referential integrity checks for orphan rows and fan-out in the reports' joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from wardledger.functions.billing import zero_if_null
from wardledger.operators.joins import live_tariffs
from wardledger.operators.reshape import union_all
from wardledger.reports.services import service_usage
from wardledger.reports.weights import WEIGHT, weighted_tariffs
from wardledger.schemas import MONEY_TOTAL
from wardledger.sources.tables import BillingTables


def count_orphans(children: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    """Return one row with the counts of child rows, null-key rows, orphan rows and distinct orphan keys."""
    parent_keys = parents.select(join_key, lit(True).alias("has_parent")).distinct()
    row_count = col("count")
    is_orphan = col(join_key).isNotNull() & col("has_parent").isNull()
    return (
        children.groupBy(join_key)
        .count()
        .join(parent_keys, join_key, "left")
        .agg(
            zero_if_null(F.sum(row_count)).alias("child_rows"),
            zero_if_null(F.sum(when(col(join_key).isNull(), row_count))).alias(
                "null_keys"
            ),
            zero_if_null(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def orphan_audit(tables: BillingTables) -> DataFrame:
    """Run `count_orphans` for each relation that a report joins on, including voided rows on both sides."""
    people = tables["person"].withColumnRenamed("person_id", "patient_id")
    relations = {
        "patient_person": (tables["patient"], people, "patient_id"),
        "order_entries_patient": (
            tables["order_entries"],
            tables["patient"],
            "patient_id",
        ),
        "receipts_patient": (tables["receipts"], tables["patient"], "patient_id"),
        "order_entries_services": (
            tables["order_entries"],
            tables["services"],
            "service_id",
        ),
        "service_prices_services": (
            tables["service_prices"],
            tables["services"],
            "service_id",
        ),
        "order_entries_live_tariff": (
            tables["order_entries"],
            live_tariffs(tables),
            "service_id",
        ),
    }
    return union_all(
        count_orphans(*join_args).select(lit(relation).alias("relation"), "*")
        for relation, join_args in relations.items()
    )


def reconciliation_distortion(tables: BillingTables) -> DataFrame:
    """Return the services whose live lines the reconciliation over- or undercounts, and the resulting error.

    A line is counted once per live tariff, so it is dropped if its service is unknown or has none.
    ``overstated_by`` sums to the reconciliation's total paid minus the actual amount paid.
    """
    fan_out = (
        weighted_tariffs(tables)
        .groupBy("service_id")
        .agg(F.sum(WEIGHT).alias("times_counted"))
    )
    times_counted = zero_if_null("times_counted")
    paid = zero_if_null("amount_paid").cast(MONEY_TOTAL)
    return (
        service_usage(tables)
        .join(fan_out, "service_id", "left")
        .filter(times_counted != 1)
        .select(
            "service_id",
            "order_lines",
            times_counted.alias("times_counted"),
            paid.alias("really_paid"),
            (paid * (times_counted - 1)).alias("overstated_by"),
        )
    )
