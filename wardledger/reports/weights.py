"""Weighted joins that count matching row combinations without materializing them.

A restored dump can contain duplicate patient, person, service or tariff rows, and the report counts
every combination. Joining 1,000 copies of a patient to 1,000 copies of their person record would
fan out to a million rows. Instead, identical rows are deduplicated into one row with a ``weight``,
and joins multiply the weights.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from wardledger.functions import ColumnOrName, as_column
from wardledger.operators.joins import live_tariffs, person_demographics, service_names
from wardledger.sources.tables import BillingTables

WEIGHT = "weight"


def weighted(column: ColumnOrName) -> Column:
    """Multiply a column by the row's weight, the number of combinations the row represents."""
    return as_column(column) * col(WEIGHT)


def weighted_services(tables: BillingTables) -> DataFrame:
    """Return deduplicated ``service_id`` and ``service_name`` pairs with their ``weight``."""
    return _deduplicate_with_weights(service_names(tables), tables)


def weighted_tariffs(tables: BillingTables, price_type: str | None = None) -> DataFrame:
    """Join `weighted_services` to each non-voided ``price`` and ``price_type``, dropping unmatched rows."""
    tariffs_df = _deduplicate_with_weights(live_tariffs(tables, price_type), tables)
    return _join_weighted(
        weighted_services(tables), tariffs_df, tables.by("service_id")
    )


def weighted_patients(
    patients_df: DataFrame,
    tables: BillingTables,
    as_of: date,
    *attributes: ColumnOrName
) -> DataFrame:
    """Return ``patient_id``, ``attributes`` and ``weight`` for patients with a matching person record.

    The attributes are expressions over the person's ``gender`` and ``age`` on the ``as_of`` date.
    """
    join_keys = tables.by("patient_id")
    demographics_df = person_demographics(tables, as_of).select(*join_keys, *attributes)
    return _join_weighted(
        _deduplicate_with_weights(patients_df.select(join_keys), tables),
        _deduplicate_with_weights(demographics_df, tables),
        join_keys,
    )


def _deduplicate_with_weights(df: DataFrame, tables: BillingTables) -> DataFrame:
    if tables.unique_ids:
        return df.withColumn(WEIGHT, lit(1))
    return df.groupBy(df.columns).agg(count("*").alias(WEIGHT))


def _join_weighted(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined_df = left_df.join(
        right_df.withColumnRenamed(WEIGHT, "_other_weight"), join_keys
    )
    return joined_df.withColumn(WEIGHT, weighted("_other_weight")).drop("_other_weight")
