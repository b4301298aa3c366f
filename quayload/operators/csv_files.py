"""Parse many CSV files with different schemas at once.

The input is a DataFrame of ``(file_id, record_no, payload)`` where record 0 is the file's header. A file is readable if
its header is well-formed. A record is valid if it is well-formed and has the same ``width`` (field count) as the header.

Statistics are aggregated by file and width before being joined to the headers. This avoids joining or shuffling the
records by file, so a very large file is still processed with one task per block.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    decode,
    element_at,
    is_valid_utf8,
    lit,
    posexplode,
    regexp_count,
    size,
    transform,
    when,
)

from quayload.functions.csv_text import split_record
from quayload.functions.names import safe_names
from quayload.functions.text import (
    MISSING_VALUE_TOKENS,
    cleanse,
    decode_utf8,
    strip_byte_order_mark,
    tokens_to_null,
)
from quayload.functions.values import evaluate_once
from quayload.operators.inference import inferred_type, type_evidence
from quayload.operators.previews import SAMPLE_RECORDS, limit_rows_per_file
from quayload.operators.skew import join_adaptive
from quayload.session import materialize

FILE_KEYS = ["file_id", "width"]
FILE_COLUMN_KEYS = ["file_id", "width", "column_no"]


def is_header() -> Column:
    """Return a predicate that matches header records."""
    return col("record_no") == 0


def with_fields(records_df: DataFrame) -> DataFrame:
    """Add the ``fields`` array and its ``width``; both are null for a malformed record."""
    return (
        records_df.withColumn("_text", decode_utf8(col("payload")))
        .withColumn("fields", evaluate_once(split_record(col("_text"))))
        .withColumn("width", array_size("fields"))
        .drop("_text")
    )


def extract_headers(records_df: DataFrame) -> DataFrame:
    """Return ``(file_id, width, header)`` for each readable file."""
    return _filter_well_formed(records_df.filter(is_header())).select(
        *FILE_KEYS, col("fields").alias("header")
    )


def header_columns(records_df: DataFrame) -> DataFrame:
    """Return ``(file_id, width, column_no, header_text)`` for each column of each readable file."""
    return _explode_with_column_no(extract_headers(records_df), "header", "header_text")


def extract_data_records(records_df: DataFrame) -> DataFrame:
    """Return ``(file_id, width, record_no, fields)`` for each well-formed data record, regardless of width."""
    return _filter_well_formed(records_df.filter(~is_header())).select(
        *FILE_KEYS, "record_no", "fields"
    )


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode ``fields`` into one row per cell, with its ``column_no`` and cleansed ``value``."""
    return _explode_with_column_no(df, "fields", "value").withColumn(
        "value", cleanse(col("value"))
    )


def scan(
    records_df: DataFrame, missing_tokens: Collection[str] = MISSING_VALUE_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """Return the fields of valid records with their header text, and the rejected data records with a ``reason``."""
    headers_df = extract_headers(records_df).select(
        "file_id", transform("header", strip_byte_order_mark).alias("header")
    )
    parsed_df = with_fields(
        join_adaptive(
            records_df.filter(~is_header()),
            materialize(headers_df),
            ["file_id"],
            "left",
        )
    )
    reason = (
        when(col("header").isNull(), "no_header")
        .when(col("fields").isNull(), "malformed")
        .when(col("width") != size("header"), "field_count")
    )
    valid_df = parsed_df.filter(col("width") == size("header"))
    fields_df = _explode_with_column_no(valid_df, "fields", "value").select(
        "file_id",
        "record_no",
        "column_no",
        element_at("header", col("column_no")).alias("header_text"),
        tokens_to_null(col("value"), missing_tokens).alias("field_value"),
    )
    return fields_df, parsed_df.filter(reason.isNotNull()).select(
        "file_id", "record_no", reason.alias("reason"), "payload"
    )


def first_records(records_df: DataFrame, limit: int = SAMPLE_RECORDS) -> DataFrame:
    """Return the first ``limit`` data records of each file as ``record_text``, including malformed ones."""
    sample_df = limit_rows_per_file(
        records_df.filter(~is_header()), ["record_no"], limit
    )
    return sample_df.select(
        "file_id", "record_no", decode_utf8(col("payload")).alias("record_text")
    )


def repair_invalid_utf8(records_df: DataFrame) -> DataFrame:
    """Return the repaired ``clean_text`` and the ``replaced_count`` of bytes for each record with invalid UTF-8."""

    def count_question_marks(text: Column) -> Column:
        return regexp_count(text, lit(r"\?"))

    invalid_df = records_df.filter(~is_valid_utf8(col("payload").cast("string")))
    repaired_df = invalid_df.withColumn("clean_text", decode_utf8(col("payload")))
    replaced_count = count_question_marks(col("clean_text")) - count_question_marks(
        decode("payload", "ISO-8859-1")
    )
    return repaired_df.select(
        "file_id", "record_no", "clean_text", replaced_count.alias("replaced_count")
    )


def column_names(records_df: DataFrame) -> DataFrame:
    """Return each header field's ``header_text`` and a snake_case ``column_name`` that is unique within the file."""
    headers_df = extract_headers(records_df).withColumn(
        "names", safe_names(col("header"))
    )
    return _explode_with_column_no(headers_df, "header", "header_text").select(
        *FILE_COLUMN_KEYS,
        "header_text",
        element_at("names", col("column_no")).alias("column_name"),
    )


def infer_schemas(records_df: DataFrame) -> DataFrame:
    """Return the ``value_count`` and inferred ``data_type`` for each column of each readable file."""
    return (
        header_columns(records_df)
        .join(
            _infer_column_types(extract_data_records(records_df)),
            FILE_COLUMN_KEYS,
            "left",
        )
        .select(
            "file_id",
            "column_no",
            coalesce("value_count", lit(0)).alias("value_count"),
            coalesce("data_type", lit("string")).alias("data_type"),
        )
    )


def find_sample_type_mismatches(
    records_df: DataFrame, sample_size: int = SAMPLE_RECORDS
) -> DataFrame:
    """Find columns whose ``sample_type``, from the first ``sample_size`` valid records, differs from ``full_type``."""
    data_df = records_df.filter(~is_header())
    large_files_df = (
        data_df.groupBy("file_id").count().filter(col("count") > sample_size)
    )
    widths_df = (
        extract_headers(records_df)
        .join(large_files_df, "file_id")
        .select("file_id", col("width").alias("header_width"))
    )
    parsed_df = with_fields(join_adaptive(data_df, materialize(widths_df), ["file_id"]))
    valid_df = parsed_df.filter(col("width") == col("header_width")).select(
        *FILE_KEYS, "record_no", "fields"
    )
    sample_types_df = _infer_column_types(
        limit_rows_per_file(valid_df, ["record_no"], sample_size)
    ).withColumnRenamed("data_type", "sample_type")
    full_types_df = _infer_column_types(valid_df).withColumnRenamed(
        "data_type", "full_type"
    )
    joined_df = sample_types_df.join(full_types_df, FILE_COLUMN_KEYS).select(
        "file_id", "column_no", "sample_type", "full_type"
    )
    return joined_df.filter(col("sample_type") != col("full_type"))


def _filter_well_formed(records_df: DataFrame) -> DataFrame:
    return with_fields(records_df).filter(col("fields").isNotNull())


def _explode_with_column_no(
    df: DataFrame, array_col: str, element_col: str
) -> DataFrame:
    other_cols = [name for name in df.columns if name != array_col]
    exploded_df = df.select(
        *other_cols, posexplode(array_col).alias("column_no", element_col)
    )
    return exploded_df.withColumn("column_no", col("column_no") + 1)


def _infer_column_types(df: DataFrame) -> DataFrame:
    type_stats_df = type_evidence(explode_cells(df), FILE_COLUMN_KEYS)
    return type_stats_df.select(
        *FILE_COLUMN_KEYS, "value_count", inferred_type().alias("data_type")
    )
