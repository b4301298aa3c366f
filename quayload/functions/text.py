"""Text cleansing applied on load: repair invalid UTF-8, trim trailing whitespace and convert blank strings to null."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    is_valid_utf8,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\f\r"

# Missing-value markers commonly written by spreadsheets and DataFrame libraries.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The well-formed UTF-8 byte sequences (The Unicode Standard, table 3-7).
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"[\xEE-\xEF][\x80-\xBF]{2}",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
_INVALID_UTF8_BYTE_PATTERN = rf"\G((?:{'|'.join(_UTF8_SEQUENCES)})*+)[\x80-\xFF]"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each byte outside a well-formed sequence with '?'.

    ``make_valid_utf8`` is unsuitable: it replaces a truncated sequence as a whole, and its replacement character is
    indistinguishable from one in the source data. Decoding as Latin-1 lets the regex match each byte as one character.
    """
    text = payload.cast("string")
    repaired = regexp_replace(
        decode(payload.cast("binary"), "ISO-8859-1"), _INVALID_UTF8_BYTE_PATTERN, "$1?"
    )
    return when(is_valid_utf8(text), text).otherwise(
        encode(repaired, "ISO-8859-1").cast("string")
    )


def trim_blanks(text: Column) -> Column:
    """Remove trailing ASCII whitespace, preserving leading and non-ASCII whitespace."""
    return rtrim(text, lit(ASCII_WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")


def blank_to_null(text: Column) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return when(~is_blank(text), text)


def cleanse(text: Column) -> Column:
    """Apply the equivalent of ``trim_blanks`` and ``blank_to_null`` in one step."""
    return nullif(trim_blanks(text), lit(""))


def tokens_to_null(
    text: Column, tokens: Collection[str] = MISSING_VALUE_TOKENS
) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~text.isin(*tokens), text)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark."""
    return regexp_replace(text, r"\A\ufeff", "")
