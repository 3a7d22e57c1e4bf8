"""Visit metrics computed from the registration, order entry and receipt streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.billing import is_live, money_total
from wardledger.functions.periods import day_of
from wardledger.operators.reshape import union_all
from wardledger.operators.skew import deduplicate_stream
from wardledger.sources.files import join_path
from wardledger.sources.upserts import month_partition
from wardledger.streaming.runtime import LiveTable, StreamJob


def ingest_receipts(receipts: DataFrame, job: StreamJob) -> LiveTable:
    """Append deduplicated receipts to ``receipts``, and rows without a payment timestamp to ``quarantine``.

    Spark's file sink logs the files of committed batches, so readers never see an interrupted batch's output.
    """
    spark = receipts.sparkSession
    has_timestamp = col("payment_stamp").isNotNull()
    deduplicated = deduplicate_stream(receipts.filter(has_timestamp)).withColumn(
        "payment_date", day_of("payment_stamp")
    )

    def start_append_query(df: DataFrame, table_name: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option(
            "path", join_path(job.folder, table_name)
        )
        return job.start(spark, writer, table_name)

    def read_receipts() -> DataFrame:
        return spark.read.schema(deduplicated.schema).parquet(
            join_path(job.folder, "receipts")
        )

    return LiveTable(
        [
            start_append_query(deduplicated, "receipts"),
            start_append_query(receipts.filter(~has_timestamp), "quarantine"),
        ],
        read_receipts,
    )


def daily_visits(patients: DataFrame, receipts: DataFrame, job: StreamJob) -> LiveTable:
    """Count registrations and same-day returning patients for each day that has a registration.

    This needs two aggregations, but the stream supports only one. The streaming aggregation counts receipts
    per patient and day, and registrations per day. Counts that contribute to the daily totals are upserted
    into an intermediate table, from which only the days affected by each micro-batch are re-aggregated.
    """
    spark = patients.sparkSession
    events = union_all(
        [
            patients.select(day_of("date_created").alias("registration_date")).dropna(),
            receipts.select(
                day_of("payment_stamp").alias("registration_date"), "patient_id"
            ).dropna(),
        ]
    )
    is_registration = col("patient_id").isNull()
    contributes_to_totals = is_registration | (col("count") > 1)
    counts = (
        events.groupBy("registration_date", "patient_id")
        .count()
        .filter(contributes_to_totals)
    )
    partition = month_partition("registration_date")
    counts_table = job.table(
        spark, "daily_visit_parts", ["registration_date", "patient_id"], partition
    )
    totals_table = job.table(spark, "daily_visits", ["registration_date"], partition)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> bool:
        is_new_batch = counts_table.upsert(batch_df, batch_label)
        daily_totals = (
            counts_table.read(
                matching=counts_table.last_written()
                .select("registration_date")
                .distinct()
            )
            .groupBy("registration_date")
            .agg(
                F.sum(when(is_registration, col("count"))).alias("total_registrations"),
                count("patient_id").alias("total_returning_patients"),
            )
            .filter(col("total_registrations") > 0)
            .withColumn(
                "total_visits",
                col("total_registrations") + col("total_returning_patients"),
            )
        )
        totals_table.upsert(daily_totals, batch_label)
        return is_new_batch

    return LiveTable([job.for_each_change(counts, upsert_batch)], totals_table.read)


def unreceipted_visits(
    order_entries: DataFrame, receipts: DataFrame, job: StreamJob
) -> LiveTable:
    """Track the visits (one per patient and day) that have charges but no receipt yet.

    The streams are unioned and aggregated by patient and day rather than joined, so state is one small
    row per visit, and a receipt clears its visit whether it arrives before or after the order entries.
    """
    keys = ["patient_id", "visit_date"]
    charges = order_entries.filter(is_live() & (col("full_price") > 0))
    events = union_all(
        [
            charges.withColumn("visit_date", day_of("order_date")).select(
                *keys, "full_price", "amount_paid"
            ),
            receipts.withColumn("visit_date", day_of("payment_stamp")).select(keys),
        ]
    )
    visits = (
        events.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            count("full_price").alias("order_lines"),
            money_total("full_price").alias("billed"),
            money_total("amount_paid").alias("paid"),
            bool_or(col("full_price").isNull()).alias("has_receipt"),
        )
        .filter(col("order_lines") > 0)
    )
    live_table = job.upsert(
        visits, "unreceipted_visits", keys, delete_where=col("has_receipt")
    )
    return LiveTable(live_table.queries, lambda: live_table.read().drop("has_receipt"))
