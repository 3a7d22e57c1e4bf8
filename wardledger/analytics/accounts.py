"""Patient account analytics: lifetime metrics, arrears and running balances."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
    row_number,
)

from wardledger.functions.ages import (
    CHILD_ADULT_BANDS,
    FIVE_YEAR_BANDS,
    LIFE_STAGE_BANDS,
)
from wardledger.functions.billing import (
    is_live,
    is_underpaid,
    line_balance,
    money_total,
    zero_if_null,
)
from wardledger.functions.periods import day_of, time_bucket
from wardledger.operators.joins import patient_demographics, with_service
from wardledger.operators.ordered import running_total
from wardledger.settings import ReportSettings
from wardledger.sources.tables import BillingTables


def patient_summary(tables: BillingTables, settings: ReportSettings) -> DataFrame:
    """Return age, age bands and lifetime billing and payment metrics per patient, including voided ones."""
    metrics = {
        "order_lines": count("*"),
        "services_used": count_distinct("service_id"),
        "total_billed": money_total("full_price"),
        "total_paid": money_total("amount_paid"),
    }
    billing = (
        tables["order_entries"]
        .filter(is_live())
        .groupBy("patient_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    payments = (
        tables["receipts"]
        .groupBy("patient_id")
        .agg(
            count("*").alias("receipt_rows"),
            F.max("payment_stamp").alias("last_payment"),
        )
    )
    return (
        patient_demographics(tables, settings.today, "left")
        .join(billing, "patient_id", "left")
        .join(payments, "patient_id", "left")
        .select(
            "patient_id",
            "gender",
            col("age").alias("age_years"),
            FIVE_YEAR_BANDS.label("age").alias("five_year_band"),
            LIFE_STAGE_BANDS.label("age").alias("life_stage"),
            CHILD_ADULT_BANDS.label("age").alias("age_category"),
            *[zero_if_null(name).alias(name) for name in [*metrics, "receipt_rows"]],
            "last_payment",
        )
    )


def unpaid_lines(order_entries: DataFrame) -> DataFrame:
    """Return non-voided, underpaid lines with a non-null patient ID, adding the amount ``owed``.

    Overpayments on other lines are not netted against the amount owed.
    """
    underpaid = order_entries.filter(
        is_live() & is_underpaid() & col("patient_id").isNotNull()
    )
    return underpaid.withColumn("owed", line_balance())


def arrears_ageing(order_entries: DataFrame, settings: ReportSettings) -> DataFrame:
    """Bucket each debtor's arrears by days since the order. Future-dated orders go in the 0-30 bucket."""
    age_days = datediff(lit(settings.today), day_of("order_date"))
    buckets = {
        "owed_0_30": age_days <= 30,
        "owed_31_60": age_days.between(31, 60),
        "owed_61_90": age_days.between(61, 90),
        "owed_over_90": age_days > 90,
        "owed_undated": age_days.isNull(),
    }
    return (
        unpaid_lines(order_entries)
        .groupBy("patient_id")
        .agg(
            count("*").alias("unpaid_lines"),
            money_total("owed").alias("total_owed"),
            *[
                money_total("owed", where=in_bucket).alias(name)
                for name, in_bucket in buckets.items()
            ],
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def top_debtors(tables: BillingTables, per_service: int = 10) -> DataFrame:
    """Return the top debtors for each service, with their share of the service's total debt.

    Spark applies the rank limit within each task before shuffling by service, so a skewed service
    does not send all of its debtors to a single task.
    """
    debts = (
        unpaid_lines(tables["order_entries"])
        .groupBy("service_id", "patient_id")
        .agg(money_total("owed").alias("amount_owed"))
    )
    service_debts = debts.groupBy("service_id").agg(
        F.sum("amount_owed").alias("service_owed")
    )
    rank_window = Window.partitionBy("service_id").orderBy(
        desc("amount_owed"), "patient_id"
    )
    share = col("amount_owed").cast("double") / col("service_owed").cast("double")
    return (
        debts.withColumn("debtor_rank", row_number().over(rank_window))
        .filter(col("debtor_rank") <= per_service)
        .join(with_service(service_debts, tables), "service_id")
        .withColumn("share_of_service", share)
        .select(
            "service_id",
            "debtor_rank",
            "service_name",
            "patient_id",
            "amount_owed",
            "share_of_service",
        )
    )


def running_balance(order_entries: DataFrame) -> DataFrame:
    """Return billed and paid amounts and the running ``balance`` per patient and order timestamp."""
    lines = (
        order_entries.filter(is_live())
        .dropna(subset=["patient_id", "order_date"])
        .withColumns(
            {"billed": zero_if_null("full_price"), "paid": zero_if_null("amount_paid")}
        )
    )
    entries = lines.groupBy("patient_id", "order_date").agg(
        count("*").alias("order_lines"),
        money_total("billed").alias("billed"),
        money_total("paid").alias("paid"),
    )
    bucket = time_bucket("order_date", timedelta(hours=1))
    delta = col("billed") - col("paid")
    return running_total(
        entries,
        ["patient_id"],
        "order_date",
        bucket,
        delta,
        "balance",
        summed_from=lines,
    )
