"""Repeated rows and repeated files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    lit,
    sha2,
    substring,
)

from quayload.functions.values import column, to_comparable
from quayload.operators.arrivals import earliest_file_id
from quayload.operators.skew import join_skew_aware
from quayload.session import materialize

COPY_COUNT = "_copies"


def as_comparable(df: DataFrame) -> DataFrame:
    """Normalize rows for comparison in checks by converting NaN to null and maps to sorted entries."""
    return df.select(*[to_comparable(field).alias(field.name) for field in df.schema])


def count_copies(df: DataFrame, count_as: str = COPY_COUNT) -> DataFrame:
    """Count occurrences of each distinct row, treating nulls as equal. Duplicates are combined before the shuffle."""
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias(count_as))


def dedup_stats(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the rows that deduplication would keep and remove, overall or grouped by ``group_cols``."""
    row_count = coalesce(F.sum(COPY_COUNT), lit(0))
    duplicate_count = row_count - count("*")
    return (
        count_copies(df)
        .groupBy(*group_cols)
        .agg(
            row_count.alias("row_count"),
            count("*").alias("cleaned_rows"),
            duplicate_count.alias("duplicates_removed"),
            (duplicate_count > 0).alias("has_duplicate_rows"),
        )
    )


def delivery_dedup_stats(df: DataFrame, delivery_col: str) -> DataFrame:
    """Compute ``dedup_stats`` per delivery; ``seen_before`` counts its distinct rows found in earlier deliveries."""
    value_cols = [column(name) for name in df.columns if name != delivery_col]
    first_seen_df = df.groupBy(*value_cols).agg(F.min(delivery_col).alias(delivery_col))
    new_row_counts_df = first_seen_df.groupBy(delivery_col).agg(
        count("*").alias("_new_rows")
    )
    return (
        dedup_stats(df, [delivery_col])
        .join(new_row_counts_df, delivery_col, "left")
        .withColumn("seen_before", col("cleaned_rows") - coalesce("_new_rows", lit(0)))
        .drop("_new_rows")
    )


def find_redelivered_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Find files with data records that are byte-for-byte duplicates of an earlier file, with the original's ID.

    A file's fingerprint is the sum of the SHA-256 digests of its numbered records. The sum is order-independent, so
    no task needs a whole file and only one row per file is shuffled.
    """
    digest = sha2(
        concat(
            concat(col("record_no").cast("string"), lit(":")).cast("binary"), "payload"
        ),
        256,
    )
    # Summing 24-bit chunks avoids 64-bit overflow for files of up to 2 ** 39 records.
    chunks = [
        conv(substring("_digest", start, 6), 16, 10).cast("bigint")
        for start in range(1, 49, 6)
    ]
    fingerprints_df = (
        records_df.select("file_id", "record_no", digest.alias("_digest"))
        .groupBy("file_id")
        .agg(
            array(*map(F.sum, chunks)).alias("_content"),
            count_if(col("record_no") != 0).alias("record_count"),
        )
        .filter(col("record_count") > 0)
    )
    uploads_df = materialize(
        fingerprints_df.join(files_df.select("file_id", "last_modified"), "file_id")
    )
    originals_df = (
        uploads_df.groupBy("_content")
        .agg(earliest_file_id().alias("original_file_id"), count("*").alias(COPY_COUNT))
        .filter(col(COPY_COUNT) > 1)
    )
    duplicates_df = join_skew_aware(uploads_df, originals_df, ["_content"]).filter(
        col("file_id") != col("original_file_id")
    )
    return duplicates_df.select("file_id", "original_file_id", "record_count")
