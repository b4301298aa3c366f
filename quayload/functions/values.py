"""Null handling, comparison and hashing for typed columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    isnan,
    length,
    lit,
    map_entries,
    md5,
    rint,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

NESTED_TYPES = (ArrayType, StructType, MapType)

# By default, Spark's JSON output omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots."""
    return col(quoted(name))


def nan_to_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null so that Spark treats it as missing."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(~isnan(value), value)
    return value


def finite_or_null(value: Column) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)


def to_orderable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted arrays of entries, since Spark cannot sort or join on maps."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_orderable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_orderable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return sort_array(
        map_entries(
            transform_values(
                value, lambda _, item: to_orderable(item, data_type.valueType)
            )
        )
    )


def to_comparable(field: StructField) -> Column:
    """Normalize a column for comparison in checks: NaN becomes null and maps become sorted arrays of entries."""
    return to_orderable(nan_to_null(column(field.name), field.dataType), field.dataType)


def as_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string the loader can parse back, using JSON for nested types and Base64 for binary."""
    if isinstance(data_type, NESTED_TYPES):
        return to_json(value, _LOSSLESS_JSON)
    if isinstance(data_type, BinaryType):
        return base64(value)
    return value.cast("string")


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small static mapping, returning null if it is not found."""
    entries = create_map(*[lit(text) for pair in mapping.items() for text in pair])
    return try_element_at(entries.cast("map<string,string>"), key)


def all_not_null(names: Sequence[str]) -> Column:
    """Check whether all the named columns are non-null."""
    condition = lit(True)
    for name in names:
        condition &= column(name).isNotNull()
    return condition


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half-to-even to three decimal places. Scaling before dividing keeps ties exact."""
    return rint(try_divide(numerator * 1000.0, denominator)) / 1000


def plain_hash(names: Sequence[str]) -> Column:
    """Return the MD5 of the values joined by ``||``, as is common in SQL warehouses, or null if any value is null."""
    concatenated = concat_ws("||", *[column(name).cast("string") for name in names])
    return when(all_not_null(names), md5(concatenated))


def safe_hash(names: Sequence[str]) -> Column:
    """Return the MD5 of the values encoded as ``<length>:<text>`` (``-`` for null), so the input is unambiguous."""
    texts = [column(name).cast("string") for name in names]
    encoded = [
        coalesce(concat(length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return md5(concat(*encoded))


def content_digest(fields: Iterable[StructField]) -> Column:
    """Aggregate the given columns into a 64-bit digest that is independent of row order."""
    # xxhash64 skips nulls, so hash a null flag with each value. Serializing nested values to JSON preserves their nulls.
    values = [
        (to_orderable(column(field.name), field.dataType), field.dataType)
        for field in fields
    ]
    scalars = [
        as_text(value, data_type) if isinstance(data_type, NESTED_TYPES) else value
        for value, data_type in values
    ]
    row_hash = xxhash64(
        *[part for value in scalars for part in (value.isNull(), value)]
    )
    return xxhash64(
        count("*"), bit_xor(row_hash), F.sum(shiftrightunsigned(row_hash, 44))
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    The optimizer inlines a projected expression into every filter that references it, but never inlines a generator.
    """
    return explode(array(value))


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)
