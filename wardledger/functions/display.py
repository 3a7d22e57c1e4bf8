"""Display formatting for values, labels and column headers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    rpad,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

from wardledger.functions import ColumnOrName, as_column

# Headers that are not simply the column name in title case.
SPECIAL_HEADERS = {
    "service_id": "Service ID",
    "patients_with_balance": "Patients With Outstanding Balance",
}


def display_header(column_name: str) -> str:
    """The header printed above a column, such as ``Number of Visits``."""
    words = [
        word if word == "of" else word.capitalize() for word in column_name.split("_")
    ]
    return SPECIAL_HEADERS.get(column_name, " ".join(words))


def format_money(amount: ColumnOrName, currency: str) -> Column:
    """An amount as text like ``MWK -1,234.50``. Null stays null."""
    return concat(lit(f"{currency} "), format_number(amount, 2))


def as_text(value: ColumnOrName, data_type: DataType) -> Column:
    """Cast a value to string. Timestamps get six fractional digits, or none when the fraction is zero."""
    text = as_column(value).cast("string")
    if isinstance(data_type, TimestampNTZType):
        padded = rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
        return when(text.contains("."), padded).otherwise(text)
    return text


def compose_label(category: ColumnOrName, detail: ColumnOrName) -> Column:
    """Build a label like ``adult (F)``. A null detail is shown as ``None``."""
    return format_string("%s (%s)", category, coalesce(detail, lit("None")))


def label_position(label: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label's 1-based position in ``labels``, for use as a custom sort key."""
    return array_position(lit(list(labels)), as_column(label))
