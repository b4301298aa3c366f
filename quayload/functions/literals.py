"""Strict validation and parsing of number, date, timestamp and boolean strings.

Spark's casts are too permissive for ingestion: they accept ``2024`` as a date, ``y`` as a boolean and ``1d`` as a
double, and they round decimals. Each cast here is guarded by a regex for the exact format it accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    lit,
    octet_length,
    substring,
    substring_index,
    try_parse_json,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?"

BOOLEAN = r"\A(?i:true|false)\z"
INTEGER = r"\A[+-]?\d++\z"
SHORT_INTEGER = r"\A[+-]?0*\d{1,19}\z"
PLAIN_NUMBER = r"\A[+-]?\d++(?:\.\d++)?\z"
NUMBER = r"\A[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
ISO_DATE = rf"\A{_ISO_DAY}\z"
DAY_FIRST_DATE = rf"\A\d\d-\d\d-{_YEAR}\z"
DATE_AND_TIME = rf"\A{_ISO_DAY}{_TIME_OF_DAY}\z"
TIMESTAMP = rf"\A{_ISO_DAY}(?:{_TIME_OF_DAY})?\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return _cast_if_matches(text, ISO_DATE, DateType())


def parse_day_first_date(text: Column) -> Column:
    """Parse a ``dd-MM-yyyy`` date, returning null if invalid."""
    iso_text = concat(
        substring(text, 7, 4), substring(text, 3, 4), substring(text, 1, 2)
    )
    return when(text.rlike(DAY_FIRST_DATE), iso_text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.digits]`` with a space or ``T`` separator, returning null if invalid."""
    return _cast_if_matches(text, DATE_AND_TIME, TimestampNTZType())


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if the format does not match or digits would be lost."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return _cast_if_matches(text, BOOLEAN, data_type)
        case IntegralType():
            return _cast_if_matches(text, SHORT_INTEGER, data_type)
        case DecimalType(scale=0):
            return _cast_if_matches(text, INTEGER, data_type)
        case DecimalType(scale=scale):
            return _cast_if_matches(
                text, rf"\A[+-]?\d++(?:\.\d{{1,{scale}}})?\z", data_type
            )
        case DoubleType() | FloatType():
            return _cast_if_matches(text, NUMBER, data_type)
        case DateType():
            return coalesce(parse_iso_date(text), parse_day_first_date(text))
        case TimestampNTZType() | TimestampType():
            return _cast_if_matches(text, TIMESTAMP, data_type)
        case BinaryType():
            return try_to_binary(text, lit("base64"))
        case ArrayType() | StructType() | MapType():
            return try_parse_json(text).try_cast(data_type)
    raise ValueError(f"text cannot be loaded as {data_type.simpleString()}")


def matches_declared_type(text: Column, type_name: Column) -> Column:
    """Check whether non-null text is valid for the row's ``type_name``. Unknown type names accept any value."""
    return (
        when(type_name == "boolean", text.rlike(BOOLEAN))
        .when(type_name == "bigint", parse_as(text, LongType()).isNotNull())
        .when(type_name == "decimal", text.rlike(PLAIN_NUMBER))
        .when(type_name == "double", text.rlike(NUMBER))
        .when(type_name == "date", parse_as(text, DateType()).isNotNull())
        .when(type_name == "timestamp", parse_as(text, TimestampNTZType()).isNotNull())
        .otherwise(True)
    )


def integer_digits(decimal_text: Column) -> Column:
    """Count the digits before the decimal point, including leading zeros."""
    point_pos = instr(decimal_text, ".")
    is_signed = decimal_text < "0"
    return when(point_pos > 0, point_pos - 1).otherwise(
        octet_length(decimal_text)
    ) - is_signed.cast("int")


def decimal_places(decimal_text: Column) -> Column:
    """Count the digits after the decimal point, including trailing zeros."""
    point_pos = instr(decimal_text, ".")
    return when(point_pos > 0, octet_length(decimal_text) - point_pos).otherwise(0)


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal that is independent of the session time zone."""
    return lit(text).cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Open SCD2 versions end in year 9999, which overflows pandas timestamps."""
    return substring_index(timestamp.cast("string"), ".", 1)


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))
