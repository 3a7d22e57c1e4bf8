"""Schemas for the billing tables and the tables that describe backup directories.

Timestamps are wall-clock values without a time zone, and all columns are nullable.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BILLING_SCHEMAS = {
    "patient": _build_schema(
        patient_id=LongType(), voided=IntegerType(), date_created=TimestampNTZType()
    ),
    "person": _build_schema(
        person_id=LongType(), birthdate=DateType(), gender=StringType()
    ),
    "services": _build_schema(service_id=LongType(), name=StringType()),
    "service_prices": _build_schema(
        service_id=LongType(),
        price=MONEY,
        price_type=StringType(),
        voided=IntegerType(),
    ),
    "order_entries": _build_schema(
        patient_id=LongType(),
        service_id=LongType(),
        quantity=IntegerType(),
        full_price=MONEY,
        amount_paid=MONEY,
        order_date=TimestampNTZType(),
        created_at=TimestampNTZType(),
        cashier=StringType(),
        voided=IntegerType(),
    ),
    "receipts": _build_schema(
        patient_id=LongType(),
        receipt_number=StringType(),
        payment_stamp=TimestampNTZType(),
    ),
}

BACKUP_SCHEMAS = {
    "backup_files": _build_schema(
        file_id=LongType(),
        site_id=LongType(),
        file_name=StringType(),
        modified_at=TimestampNTZType(),
        size_bytes=LongType(),
    ),
    "dump_lines": _build_schema(
        file_id=LongType(), line_no=LongType(), line_text=StringType()
    ),
}

SCHEMAS = BILLING_SCHEMAS | BACKUP_SCHEMAS

# Primary key column of each billing table in a site's source database.
ROW_ID_COLUMNS = {
    "patient": "patient_id",
    "person": "person_id",
    "services": "service_id",
    "service_prices": "price_id",
    "order_entries": "order_entry_id",
    "receipts": "receipt_id",
}


def project_schema(table_name: str, *columns: str) -> dict[str, StructType]:
    """Return a schema mapping with only the given columns of one table, for a partial restore."""
    return {table_name: StructType([SCHEMAS[table_name][name] for name in columns])}
