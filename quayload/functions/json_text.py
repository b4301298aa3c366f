"""Strict JSON parsing. Values are parsed as variants, which distinguish between ``7``, ``7.0`` and ``"7"``."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from quayload.functions.values import map_lookup

_FIELDS = "map<string,variant>"
_JSON_TYPES = {
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "STRING": "string",
    "OBJECT": "struct",
    "ARRAY": "array",
}


def parse_object(text: Column, spark: SparkSession) -> Column:
    """Parse text into a map of field names to variants. Return null unless the text is exactly one JSON object.

    Duplicate keys resolve to the last value. Spark's parser rejects them by default, so this function enables
    ``spark.sql.variant.allowDuplicateKeys`` on the session that will evaluate the expression.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an array with its hash
    # as a sentinel: the text was fully consumed only if the sentinel is parsed as the second element.
    sentinel = xxhash64(text).cast("string")
    wrapped = array(
        try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    )

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "string") == sentinel,
            try_variant_get(pair, "$[0]", _FIELDS),
        )

    return get(transform(wrapped, unwrap), 0)


def get_value_at_path(fields: Column, name: str, *nested_names: str) -> Column:
    """Return the variant at the given path in a parsed object, or null if the path does not exist."""
    value = try_element_at(fields, lit(name))
    if not nested_names:
        return value
    return try_variant_get(
        value, "$" + "".join(f'["{nested}"]' for nested in nested_names), "variant"
    )


def json_type(value: Column) -> Column:
    """Return the type: boolean, bigint (64-bit), double (other numbers), string, struct, array; null for JSON null."""
    # Variant schemas can include parameters, as in DECIMAL(2,1). A two-letter prefix is enough to identify the type.
    types_by_prefix = {schema[:2]: name for schema, name in _JSON_TYPES.items()}
    return map_lookup(substring(schema_of_variant(value), 1, 2), types_by_prefix)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_bigint(value: Column) -> Column:
    """Return the value of a JSON integer that fits in 64 bits, or null for any other type."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return value.try_cast("array<variant>")
