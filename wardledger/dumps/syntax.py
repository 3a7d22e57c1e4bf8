"""Regex patterns and column expressions for parsing and serializing MySQL-style dumps.

Repeated groups are possessive, so matching takes linear time and constant stack on lines of any size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from wardledger.functions import ColumnOrName, as_column
from wardledger.functions.display import as_text

DUMP_SUFFIX = ".sql.gz"
COMPLETION_MARKER = "-- Dump completed"
DATA_PREFIX = "INSERT INTO "

_NAMES = r"`[^`]+`(?:, `[^`]+`)*+"
_STRING = r"'[^'\\]*(?:\\.[^'\\]*)*+'"
_FIELD = rf"(?:-?\d+(?:\.\d+)?|{_STRING}|NULL)"
_YEAR = r"(?:\d{3}[1-9]|\d\d[1-9]0|\d[1-9]00|[1-9]000)"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_DAY = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_DATE = rf"(?:{_YEAR}-{_DAY}|(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"

QUOTED_NAME = r"`([^`]*)`"
DEFINITION_START = r"\ACREATE TABLE `([^`]+)` \(\z"
COLUMN_LINE = r"\A  `([^`]+)`(?: ([^ ]*))?"

_COLUMN_LIST = rf"\AINSERT INTO `[^`]+` \(({_NAMES})\) VALUES "
_BEFORE_TUPLE = rf"(?:,|\AINSERT INTO `[^`]+` (?:\({_NAMES}\) )?VALUES )"
_AFTER_TUPLE = r"(?:(?=,)|;\z)"
_TUPLE_OR_REST = rf"(?s){_BEFORE_TUPLE}\(({_FIELD}(?:,{_FIELD})*+)\){_AFTER_TUPLE}|.+"
_FIELD_OF_CHECKED_TUPLE = rf"(?s)[^',]+|{_STRING}"

# Patterns for Arrow, whose regex engine never backtracks and so has no possessive quantifiers.
INSERT_HEADER = rf"\AINSERT INTO `[^`]+` (?:\({_NAMES}\) )?VALUES ".replace("*+", "*")
_TUPLE = rf"\({_FIELD}(?:,{_FIELD})*\)".replace("*+", "*")
WELL_FORMED_LINE = rf"(?s){INSERT_HEADER}{_TUPLE}(?:,{_TUPLE})*;\z"

# Backslash escape sequences. Any other escaped character decodes to itself.
DECODE_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\0", "Z": "\x1a"}
# Characters escaped on write. The backslash must come first, since the other escapes add backslashes.
ENCODE_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "\n": "n",
    "\r": "r",
    "\0": "0",
    "\x1a": "Z",
}


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group, or null if it is unmatched or empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def extract_table_name(line: ColumnOrName) -> Column:
    """Extract the target table of an INSERT line, or null if it has none."""
    return regexp_extract_or_null(line, QUOTED_NAME)


def extract_column_names(line: ColumnOrName) -> Column:
    """Extract the explicit column list of an INSERT line, or null if it has none."""
    return regexp_extract_all(
        regexp_extract_or_null(line, _COLUMN_LIST), lit(QUOTED_NAME)
    )


def extract_tuples(line: ColumnOrName) -> Column:
    """Extract the tuples of an INSERT line, without their parentheses.

    The same pass validates the line: a malformed remainder yields an empty string.
    """
    return regexp_extract_all(line, lit(_TUPLE_OR_REST), 1)


def extract_fields(tuple_content: ColumnOrName) -> Column:
    """Extract the raw fields of a tuple, including quotes."""
    return regexp_extract_all(tuple_content, lit(_FIELD_OF_CHECKED_TUPLE), 0)


def decode_field(field: Column) -> Column:
    """Decode a raw field: map a bare NULL to null, leave numbers as is, and unquote and unescape strings."""

    def replace_escapes(segment: Column) -> Column:
        for escape_code, character in DECODE_ESCAPES.items():
            segment = replace(segment, lit(f"\\{escape_code}"), lit(character))
        return replace(segment, lit("\\"))

    content = substr(field, lit(2), length(field) - 2)
    # Split on escaped backslashes first, so every remaining backslash starts an escape sequence.
    segments = transform(split(content, r"\\\\"), replace_escapes)
    return (
        when(~field.startswith("'"), when(field != "NULL", field))
        .when(field.contains("\\"), array_join(segments, "\\"))
        .otherwise(content)
    )


def value_pattern(data_type: DataType) -> str | None:
    """Return a regex for valid values of a type, or None if any is valid. Integer ranges are not checked."""
    if isinstance(data_type, StringType):
        return None
    if isinstance(data_type, IntegralType):
        return r"\A-?0*\d{1,19}\z"
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        integer_part = rf"0*\d{{1,{integer_digits}}}" if integer_digits else "0+"
        fractional_part = (
            rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return rf"\A-?{integer_part}{fractional_part}\z"
    if isinstance(data_type, DateType):
        return rf"\A{_DATE}\z"
    if isinstance(data_type, TimestampNTZType):
        return rf"\A{_DATE} {_TIME}\z"
    raise ValueError(f"a dumped value cannot be restored as {data_type.simpleString()}")


def serialize_field(value: ColumnOrName, data_type: DataType) -> Column:
    """Serialize a value as a SQL literal that round-trips through a restore."""
    text = as_text(as_column(value), data_type)
    if isinstance(data_type, StringType):
        for character, escape_code in ENCODE_ESCAPES.items():
            text = replace(text, lit(character), lit(f"\\{escape_code}"))
    if not isinstance(data_type, NumericType):
        text = concat(lit("'"), text, lit("'"))
    return coalesce(text, lit("NULL"))


def serialize_tuple(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as one tuple of an INSERT line."""
    fields = concat_ws(
        ",", *[serialize_field(field.name, field.dataType) for field in schema]
    )
    return concat(lit("("), fields, lit(")"))
