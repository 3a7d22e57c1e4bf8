"""Billing expressions: predicates for live, paying, free and underpaid lines, and monetary aggregates."""

import string
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    nullif,
    translate,
    trim,
    when,
)

from wardledger.functions import ColumnOrName, as_column
from wardledger.schemas import MONEY_TOTAL


def is_live() -> Column:
    """Check that a row has not been voided. A row with a null flag is not live."""
    return col("voided") == 0


def is_paying(threshold: Decimal) -> Column:
    """Check whether a line's billed amount is at least the threshold, regardless of the amount paid."""
    return col("full_price") >= lit(threshold)


def is_free() -> Column:
    """Check whether a line's billed amount is zero."""
    return col("full_price") == 0


def is_underpaid() -> Column:
    """Check whether a line's paid amount is below its billed amount. Null amounts never match."""
    return col("amount_paid") < col("full_price")


def line_balance() -> Column:
    """Return a line's billed amount minus its paid amount."""
    return col("full_price") - col("amount_paid")


def debtor_id() -> Column:
    """Return ``patient_id`` for underpaid lines and null otherwise."""
    return when(is_underpaid(), col("patient_id"))


def payment_flags(threshold: Decimal) -> dict[str, Column]:
    """Return the paying, free and underpaid flags keyed by column name, with nulls coalesced to false."""
    predicates = {
        "is_paying": is_paying(threshold),
        "is_free": is_free(),
        "is_underpaid": is_underpaid(),
    }
    return {
        name: coalesce(predicate, lit(False)) for name, predicate in predicates.items()
    }


def payer_segment(threshold: Decimal) -> Column:
    """Aggregate a group's lines into a payer segment: ``paying``, ``non_paying``, ``both`` or ``neither``."""
    has_paying_line = bool_or(is_paying(threshold))
    has_free_line = bool_or(is_free())
    return (
        when(has_paying_line & has_free_line, "both")
        .when(has_paying_line, "paying")
        .when(has_free_line, "non_paying")
        .otherwise("neither")
    )


def clean_receipt_number() -> Column:
    """Normalize a receipt number by trimming spaces and uppercasing ASCII letters; null if empty."""
    trimmed = nullif(trim("receipt_number"), lit(""))
    # Unlike upper, translate leaves non-ASCII letters unchanged. It is slow, but few values need it.
    uppercased = translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return when(col("receipt_number").rlike("[a-z]"), uppercased).otherwise(trimmed)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of an amount over a group, or null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of an amount over a group's rows matching ``where``, or 0 if there are none."""
    if where is not None:
        amount = when(where, as_column(amount))
    return zero_if_null(money_sum(amount))
