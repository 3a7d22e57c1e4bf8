"""Joins between the billing tables.

These joins use no broadcast hints: Spark broadcasts a side only when it is small enough, and
shuffles otherwise. The ``with_`` functions expect pre-aggregated input, where hot keys such as a
shared walk-in account or a high-volume service have only a few rows. To join individual order
lines, use `wardledger.operators.skew.lookup_join` instead.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardledger.functions.ages import age_years
from wardledger.functions.billing import is_live
from wardledger.sources.tables import BillingTables


def service_names(tables: BillingTables) -> DataFrame:
    """Return ``service_id`` and ``service_name`` from the service catalogue."""
    return tables["services"].select(
        *tables.by("service_id"), col("name").alias("service_name")
    )


def with_service(df: DataFrame, tables: BillingTables, how: str = "inner") -> DataFrame:
    """Add ``service_name`` by joining on ``service_id``. Unmatched rows are dropped by default."""
    return df.join(service_names(tables), tables.by("service_id"), how)


def live_tariffs(tables: BillingTables, price_type: str | None = None) -> DataFrame:
    """Return active tariffs, optionally filtered by ``price_type``. A service can have zero or more."""
    tariffs_df = tables["service_prices"].filter(is_live())
    if price_type is not None:
        tariffs_df = tariffs_df.filter(col("price_type") == price_type)
    return tariffs_df.select(*tables.by("service_id", "price", "price_type"))


def person_demographics(tables: BillingTables, as_of: date) -> DataFrame:
    """Return each person's ``gender`` and ``age`` on ``as_of``, aliasing ``person_id`` to ``patient_id``."""
    return tables["person"].select(
        *tables.by(
            col("person_id").alias("patient_id"),
            "gender",
            age_years("birthdate", as_of).alias("age"),
        )
    )


def patient_demographics(
    tables: BillingTables, as_of: date, how: str = "inner"
) -> DataFrame:
    """Return patients, including voided ones, with ``date_created``, ``gender`` and ``age``.

    Patients without a matching person record are dropped by default.
    """
    patients_df = tables["patient"].select(*tables.by("patient_id", "date_created"))
    return patients_df.join(
        person_demographics(tables, as_of), tables.by("patient_id"), how
    )


def with_demographics(df: DataFrame, tables: BillingTables, as_of: date) -> DataFrame:
    """Add ``gender`` and ``age``, keeping only rows with a match in both ``patient`` and ``person``."""
    return df.join(
        patient_demographics(tables, as_of).drop("date_created"),
        tables.by("patient_id"),
    )
