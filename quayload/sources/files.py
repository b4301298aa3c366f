"""Helpers for reading a delivery (a file, folder or glob in a single format) and writing tables as CSV."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayload.functions.object_keys import FILE_FORMATS
from quayload.functions.text import MISSING_VALUE_TOKENS, tokens_to_null
from quayload.functions.values import as_text, column

# RFC 4180 options for Spark's CSV reader and writer. The defaults escape with backslashes, trim values and
# auto-detect line endings.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Options for CSV written by this library. Files are kept small because Spark's reader cannot split multiline CSV.
OWN_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "quoteAll": "true",
    "maxRecordsPerFile": "1000000",
}


def read_delivery(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a delivery for ad hoc inspection. Loads use stricter readers; see ``landing``."""
    validate_file_format(file_format)
    return {"csv": scan_csv, "json": scan_ndjson, "parquet": scan_parquet}[file_format](
        spark, path
    )


def validate_file_format(file_format: str) -> None:
    """Raise ``ValueError`` if the format is not in ``FILE_FORMATS``."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unsupported file format {file_format!r}; expected one of {', '.join(FILE_FORMATS)}"
        )


def scan_csv(
    spark: SparkSession,
    path: str,
    missing_tokens: Collection[str] = MISSING_VALUE_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header into string columns, converting ``missing_tokens`` to null.

    If no value contains a line break, pass ``multi_line=False`` to make the files splittable.
    """
    df = spark.read.options(**{**CSV_OPTIONS, "multiLine": multi_line}).csv(path)
    return df.select(
        *[
            tokens_to_null(column(name), missing_tokens).alias(name)
            for name in df.columns
        ]
    )


def scan_ndjson(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read newline-delimited JSON. Without a ``schema``, Spark makes an extra pass over the data to infer one."""
    return spark.read.json(
        path, schema=schema, allowSingleQuotes=False, allowNonNumericNumbers=False
    )


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet using its embedded schema."""
    return spark.read.parquet(path)


def stringify_for_csv(df: DataFrame) -> DataFrame:
    """Convert all columns to strings for Spark's CSV writer, serializing nested values as JSON."""
    return df.select(
        *[
            as_text(column(field.name), field.dataType).alias(field.name)
            for field in df.schema
        ]
    )
