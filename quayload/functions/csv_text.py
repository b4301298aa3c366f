"""Strict RFC 4180 CSV parsing and serialization.

Spark's ``from_csv`` needs the column count up front and silently accepts malformed quoting. A landing zone holds files
with many different schemas, and loads must reject malformed records, so records are parsed with regexes instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",\r\n]*+'
_FIELD = f'(?:"{QUOTED_TEXT}"|{_PLAIN_TEXT})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CAPTURE = rf'\G"?+((?<="){QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'


def split_record(text: Column) -> Column:
    """Split a record into unquoted fields; return null if quoting is malformed. An empty record has one empty field."""
    is_plain = ~(text.contains('"') | text.contains("\r") | text.contains("\n"))
    escaped_fields = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_CAPTURE), 1)
    fields = transform(
        escaped_fields, lambda field: replace(field, lit('""'), lit('"'))
    )
    return when(is_plain, split(text, ",")).when(text.rlike(_RECORD), fields)


def render_field(value: Column) -> Column:
    """Serialize a CSV field, quoting it only if it has a comma, quote or line break. Null becomes an empty field."""
    text = coalesce(value.cast("string"), lit(""))
    quote = lit('"')
    return when(
        text.rlike(r'[",\r\n]'), concat(quote, replace(text, quote, lit('""')), quote)
    ).otherwise(text)


def render_record(fields: Column) -> Column:
    """Serialize an array of fields as a CSV record with no line terminator. This is the inverse of ``split_record``."""
    return array_join(transform(fields, render_field), ",")
