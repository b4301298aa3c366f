"""Profiling, quality checks, cleaning and key detection for all CSV files in a landing zone in one run.

See ``csv_files`` for the input schema and the definition of a valid record. Values are cleansed and compared as strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from quayload.functions.csv_text import render_record
from quayload.functions.literals import parse_as
from quayload.functions.text import cleanse
from quayload.functions.values import finite_or_null
from quayload.operators.csv_files import (
    FILE_KEYS,
    FILE_COLUMN_KEYS,
    explode_cells,
    extract_data_records,
    header_columns,
    extract_headers,
)
from quayload.operators.duplicates import COPY_COUNT
from quayload.operators.keys import is_candidate_key
from quayload.operators.profile import (
    NUMERIC_SUMMARY,
    summarize_value_counts,
    describe_values,
)
from quayload.operators.quality import has_too_many_missing
from quayload.operators.skew import join_adaptive
from quayload.session import materialize


def distinct_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate each file's records on cleansed ``fields``, with their ``COPY_COUNT`` and first ``record_no``."""
    cleansed_df = extract_data_records(records_df).withColumn(
        "fields", transform("fields", cleanse)
    )
    return cleansed_df.groupBy(*FILE_KEYS, "fields").agg(
        count("*").alias(COPY_COUNT), F.min("record_no").alias("record_no")
    )


def profile_files(records_df: DataFrame) -> DataFrame:
    """Compute counts per file and column, plus summary statistics for columns containing only finite numbers."""
    value_counts_df = _value_counts(extract_data_records(records_df))
    numeric_value = finite_or_null(parse_as(col("value"), DoubleType()))
    stats_df = describe_values(
        value_counts_df.withColumn("number", numeric_value).drop("value"),
        FILE_COLUMN_KEYS,
    )
    is_numeric = col("numeric_count") == col("row_count") - col("missing_count")
    return (
        header_columns(records_df)
        .join(stats_df, FILE_COLUMN_KEYS, "left")
        .select(
            "file_id",
            "column_no",
            *[
                coalesce(name, lit(0)).alias(name)
                for name in ("row_count", "missing_count", "distinct_count")
            ],
            *[when(is_numeric, col(name)).alias(name) for name in NUMERIC_SUMMARY],
        )
    )


def check_files(records_df: DataFrame) -> DataFrame:
    """Count each file's constant and sparse columns, check for duplicate rows, and report whether it ``passed``."""
    copy_count = col(COPY_COUNT)
    column_stats_df = (
        explode_cells(distinct_records(records_df))
        .groupBy(*FILE_COLUMN_KEYS)
        .agg(
            F.sum(copy_count).alias("row_count"),
            F.sum(when(col("value").isNull(), copy_count).otherwise(0)).alias(
                "missing_count"
            ),
            (F.min("value") == F.max("value")).alias("is_constant"),
            F.max(copy_count).alias("most_copies"),
        )
    )
    file_stats_df = column_stats_df.groupBy(*FILE_KEYS).agg(
        F.max("row_count").alias("row_count"),
        count_if("is_constant").cast("int").alias("constant_columns"),
        count_if(has_too_many_missing()).cast("int").alias("sparse_columns"),
        (F.max("most_copies") > 1).alias("has_duplicate_rows"),
    )
    empty_file_defaults = {
        "row_count": 0,
        "constant_columns": 0,
        "sparse_columns": 0,
        "has_duplicate_rows": False,
    }
    passed = (col("constant_columns") + col("sparse_columns") == 0) & ~col(
        "has_duplicate_rows"
    )
    results_df = (
        extract_headers(records_df)
        .join(file_stats_df, FILE_KEYS, "left")
        .drop("width", "header")
        .fillna(empty_file_defaults)
    )
    return results_df.withColumn("passed", passed)


def key_columns(distinct_df: DataFrame) -> DataFrame:
    """Compute counts and the candidate key flag ``is_key`` per file and column from ``distinct_records`` output."""
    return summarize_value_counts(
        _value_counts(distinct_df), FILE_COLUMN_KEYS
    ).withColumn("is_key", is_candidate_key())


def clean_files(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the rows of each readable file and return the cleaned records and a summary.

    The per-file summary has ``cleaned_rows``, ``duplicates_removed`` and the column positions of ``potential_keys``.
    """
    headers_df = materialize(extract_headers(records_df))
    distinct_df = materialize(distinct_records(records_df))
    header_rows_df = headers_df.select(
        "file_id",
        lit(0).cast("bigint").alias("record_no"),
        col("header").alias("fields"),
    )
    valid_df = join_adaptive(
        distinct_df, headers_df.select(*FILE_KEYS), FILE_KEYS
    ).select(*header_rows_df.columns)
    payload = render_record(col("fields")).cast("binary")
    cleaned_df = header_rows_df.union(valid_df).select(
        "file_id", "record_no", payload.alias("payload")
    )

    key_positions = sort_array(collect_list(when(col("is_key"), col("column_no"))))
    file_stats_df = (
        key_columns(distinct_df)
        .groupBy(*FILE_KEYS)
        .agg(
            F.max("cleaned_rows").alias("cleaned_rows"),
            F.max(col("row_count") - col("cleaned_rows")).alias("duplicates_removed"),
            array_join(key_positions.cast("array<string>"), ",").alias(
                "potential_keys"
            ),
        )
    )
    empty_file_defaults = {
        "cleaned_rows": 0,
        "duplicates_removed": 0,
        "potential_keys": "",
    }
    return cleaned_df, headers_df.join(file_stats_df, FILE_KEYS, "left").drop(
        "width", "header"
    ).fillna(empty_file_defaults)


def _value_counts(df: DataFrame) -> DataFrame:
    copy_count = col(COPY_COUNT) if COPY_COUNT in df.columns else lit(1)
    return (
        explode_cells(df)
        .groupBy(*FILE_COLUMN_KEYS, "value")
        .agg(F.sum(copy_count).alias("occurrences"), count("*").alias("input_rows"))
        .withColumns({"is_missing": col("value").isNull(), "n_values": lit(1)})
    )
