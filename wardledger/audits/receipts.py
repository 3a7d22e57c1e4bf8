"""Receipt number audits: duplicates, sequence gaps and linked patient accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    substring_index,
    when,
)

from wardledger.functions.billing import clean_receipt_number
from wardledger.operators.components import connected_components
from wardledger.operators.ordered import find_serial_gaps
from wardledger.operators.skew import lookup_join
from wardledger.sources.scratch import materialize, temporary_folder

BOOK_AND_SERIAL = r"\A[A-Z]++-[0-9]{1,18}\z"


def receipt_number_conflicts(receipts: DataFrame) -> DataFrame:
    """Find duplicate receipt numbers, which inflate the visit counts.

    ``conflict_kind`` is ``reused`` (multiple times), else ``shared`` (multiple patients), else ``repeated``.
    A plain count finds the few duplicates first, since two distinct counts triple the rows shuffled.
    """
    cleaned = receipts.withColumn("receipt_number", clean_receipt_number())
    duplicates = (
        cleaned.groupBy("receipt_number").count().filter(col("count") > 1).drop("count")
    )
    conflict_kind = (
        when(col("payment_times") > 1, "reused")
        .when(col("patients") > 1, "shared")
        .otherwise("repeated")
    )
    return (
        lookup_join(
            cleaned,
            materialize(duplicates, "repeated-numbers"),
            ["receipt_number"],
            "semi",
        )
        .groupBy("receipt_number")
        .agg(
            count("*").alias("receipt_rows"),
            count_distinct("patient_id").alias("patients"),
            count_distinct("payment_stamp").alias("payment_times"),
            F.min("payment_stamp").alias("first_stamp"),
            F.max("payment_stamp").alias("last_stamp"),
        )
        .withColumn("conflict_kind", conflict_kind)
    )


def receipt_sequence_gaps(receipts: DataFrame) -> DataFrame:
    """Find missing serial ranges within each receipt book, which may indicate lost or withheld payments."""
    serials = (
        receipts.select(clean_receipt_number().alias("number"))
        .filter(col("number").rlike(BOOK_AND_SERIAL))
        .select(
            substring_index("number", "-", 1).alias("book"),
            substring_index("number", "-", -1).try_cast("long").alias("serial"),
        )
    )
    gaps = find_serial_gaps(serials, ["book"], "serial")
    return gaps.withColumn("missing_count", col("gap_end") - col("gap_start") + 1)


def linked_patient_accounts(receipts: DataFrame) -> DataFrame:
    """Assign each paying account to a connected component, using shared receipt numbers as edges.

    ``group_id`` is the component's smallest patient id. Accounts sharing a number are linked only to the
    smallest id among them, so the edge count is linear in the number of accounts rather than quadratic.
    """
    patient_receipts = receipts.dropna(subset="patient_id")
    holders = patient_receipts.select(
        clean_receipt_number().alias("number"), "patient_id"
    )
    shared = (
        holders.groupBy("number")
        .agg(
            F.min("patient_id").alias("first_holder"),
            F.max("patient_id").alias("last_holder"),
        )
        .filter(col("first_holder") < col("last_holder"))
    )
    with temporary_folder(receipts.sparkSession, "links") as scratch_dir:
        edges = lookup_join(
            holders,
            materialize(shared, "shared-numbers", scratch_dir),
            ["number"],
            "inner",
        )
        members = connected_components(edges, "patient_id", "first_holder").toDF(
            "patient_id", "group_id"
        )

    # `members` excludes each component's root, the account whose id is the group_id.
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    roots = group_sizes.withColumn("patient_id", col("group_id"))
    linked_accounts = lookup_join(members, group_sizes, ["group_id"]).unionByName(roots)
    return (
        patient_receipts.select("patient_id")
        .distinct()
        .join(linked_accounts, "patient_id", "left")
        .select(
            "patient_id",
            coalesce("group_id", "patient_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
