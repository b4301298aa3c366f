"""Sample rows from each NDJSON and Parquet file as text, to help users choose column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, row_number, xxhash64

from quayload.functions.csv_text import render_record
from quayload.functions.text import is_blank
from quayload.functions.values import as_text, column

SAMPLE_RECORDS = 100

# For row_number limits up to this threshold, Spark applies the group limit within each task before the shuffle.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def limit_rows_per_file(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per ``file_id``, with a 1-based ``row_no``.

    Avoids shuffling an entire large file to a single task.
    """

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_no = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("row_no", row_no).filter(col("row_no") <= limit)

    conf = df.sparkSession.conf
    if limit > int(conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df,
            "file_id",
            xxhash64(*order_by) % int(conf.get("spark.sql.shuffle.partitions")),
        )
    return limit_per_group(df, "file_id")


def preview_lines(lines_df: DataFrame, limit: int = SAMPLE_RECORDS) -> DataFrame:
    """Return ``(file_id, row_no, json_text)`` for each NDJSON file's first non-blank lines, even if malformed."""
    sample_df = limit_rows_per_file(
        lines_df.filter(~is_blank(col("payload"))), ["line_no"], limit
    )
    return sample_df.select("file_id", "row_no", col("payload").alias("json_text"))


def preview_rows(df: DataFrame, limit: int = SAMPLE_RECORDS) -> DataFrame:
    """Return ``(file_id, row_no, csv_text)`` for a sample of each Parquet file's rows.

    Rows are unordered, so they are sampled by a hash of their text, which is deterministic and spans the whole file.
    """
    values = [
        as_text(column(field.name), field.dataType)
        for field in df.schema
        if field.name != "file_id"
    ]
    rendered_df = df.select("file_id", render_record(array(*values)).alias("csv_text"))
    return limit_rows_per_file(
        rendered_df, [xxhash64("csv_text"), "csv_text"], limit
    ).select("file_id", "row_no", "csv_text")
