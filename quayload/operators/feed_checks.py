"""Check CSV files for consistency with other files in the same feed.

``files_df`` is a landing zone listing with table and format. See ``csv_files`` for the definition of a valid record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    format_string,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from quayload.operators import csv_files, csv_quality
from quayload.operators.arrivals import UPLOAD_ORDER, earliest_file_id
from quayload.operators.csv_files import FILE_COLUMN_KEYS
from quayload.operators.inference import combined_evidence, inferred_type, type_evidence
from quayload.operators.quality import NOT_NULL, UNIQUE, has_too_many_missing
from quayload.operators.skew import join_adaptive
from quayload.session import materialize

# Thresholds for inferring a feed's rule: the fraction of non-empty files satisfying it, and the non-empty file count.
INFERRED_RULE_MIN_SUPPORT = 0.8
INFERRED_RULE_MIN_FILES = 3


def build_file_reports(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Build a text ``report`` of size, keys and issues, and a ``passed`` flag, for every CSV file, even if unreadable.

    In addition to the automatic checks, files are validated against their feed's inferred not-null and uniqueness rules.
    """
    record_counts_df = records_df.groupBy("file_id").agg(
        count_if(~csv_files.is_header()).alias("records")
    )
    issue_counts = {
        "Unreadable records": col("records") - col("rows"),
        "Repeated rows": col("repeated"),
    }
    record_issues = [
        when(count > 0, format_string(f"{label}: %d.", count))
        for label, count in issue_counts.items()
    ]
    issues = array_compact(concat(array(*record_issues), "column_faults"))
    summary = format_string(
        "%s has %d bytes, %d rows and %d columns.",
        "object_key",
        "size_bytes",
        "rows",
        "columns",
    )
    is_readable = col("columns").isNotNull()
    unreadable_template = (
        "%s has %d bytes but no well-formed header. Unreadable records: %d."
    )
    report = when(is_readable, concat_ws(" ", summary, "keys", issues)).otherwise(
        format_string(
            unreadable_template, "object_key", "size_bytes", coalesce("records", lit(0))
        )
    )
    return (
        files_df.join(record_counts_df, "file_id", "left")
        .filter(col("records").isNotNull() | (col("file_format") == "csv"))
        .join(_findings_per_file(files_df, records_df), "file_id", "left")
        .select(
            "file_id",
            "table_name",
            (is_readable & (size(issues) == 0)).alias("passed"),
            report.alias("report"),
        )
    )


def find_first_file_type_conflicts(
    files_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Find columns where later files conflict with the type inferred from the feed's first readable file.

    Returns one row per column and ``needed_type`` (the narrowest type compatible with both files), with the number of
    conflicting files and the earliest one. Columns are compared by position. Files with a different column count are
    reported separately, in rows with a null ``column_no`` and both column counts in place of the types.
    """
    type_stats_df = type_evidence(
        csv_files.explode_cells(csv_files.extract_data_records(records_df)),
        FILE_COLUMN_KEYS,
    )
    stat_cols = [name for name in type_stats_df.columns if name not in FILE_COLUMN_KEYS]
    header_columns_df = csv_files.header_columns(records_df).join(
        files_df.select("table_name", *UPLOAD_ORDER), "file_id"
    )
    column_stats_df = materialize(
        header_columns_df.join(type_stats_df, FILE_COLUMN_KEYS, "left").drop(
            "header_text"
        )
    )

    join_keys = ["table_name", "width", "column_no"]
    first_files_df = column_stats_df.groupBy("table_name").agg(
        earliest_file_id().alias("file_id")
    )
    baseline_stats_df = materialize(
        join_adaptive(column_stats_df, first_files_df, ["table_name", "file_id"])
    )
    baseline_types_df = baseline_stats_df.select(
        *join_keys,
        inferred_type().alias("frozen_type"),
        struct(*stat_cols).alias("_first"),
    )
    types_df = (
        join_adaptive(
            column_stats_df,
            baseline_types_df.filter(col("frozen_type") != "string"),
            join_keys,
        )
        .withColumns(combined_evidence(col("_first")))
        .withColumn("needed_type", inferred_type())
    )
    width_label = format_string("%d columns", "width")
    is_first_column = col("column_no") == 1
    widths_df = join_adaptive(
        column_stats_df.filter(is_first_column).select(
            "table_name", *UPLOAD_ORDER, width_label.alias("needed_type")
        ),
        baseline_stats_df.filter(is_first_column).select(
            "table_name", width_label.alias("frozen_type")
        ),
        ["table_name"],
    )
    return (
        types_df.unionByName(widths_df, allowMissingColumns=True)
        .filter(col("needed_type") != col("frozen_type"))
        .groupBy("table_name", "column_no", "frozen_type", "needed_type")
        .agg(
            F.count("*").alias("file_count"),
            earliest_file_id().alias("first_misfit_id"),
        )
    )


def _findings_per_file(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    counts_df = csv_quality.key_columns(csv_quality.distinct_records(records_df))
    column_names_df = csv_files.column_names(records_df).join(
        files_df.select("file_id", "table_name"), "file_id"
    )
    column_stats_df = materialize(
        column_names_df.join(counts_df, FILE_COLUMN_KEYS, "left")
    )

    feed_column_keys = ["table_name", "column_name"]
    conditions = {NOT_NULL: col("missing_count") == 0, UNIQUE: col("is_key")}
    inferred_rules_df = column_stats_df.groupBy(*feed_column_keys).agg(
        *[_is_inferred_rule(conditions[rule]).alias(rule) for rule in conditions]
    )
    has_duplicates = col("distinct_count") + least("missing_count", lit(1)) < col(
        "cleaned_rows"
    )
    issues = {
        "Missing values where the feed has none": col(NOT_NULL) & ~conditions[NOT_NULL],
        "Repeated values where the feed has none": col(UNIQUE) & has_duplicates,
        "Constant": col("distinct_count") == 1,
        "Too many missing values": has_too_many_missing(),
    }
    grouped_by_file = join_adaptive(
        column_stats_df, inferred_rules_df, feed_column_keys
    ).groupBy("file_id")
    return grouped_by_file.agg(
        F.count("*").alias("columns"),
        coalesce(F.max("row_count"), lit(0)).alias("rows"),
        F.max(col("row_count") - col("cleaned_rows")).alias("repeated"),
        _format_finding("Candidate keys", col("is_key")).alias("keys"),
        array(
            *[_format_finding(label, condition) for label, condition in issues.items()]
        ).alias("column_faults"),
    )


def _is_inferred_rule(condition: Column) -> Column:
    return (F.count(condition) >= INFERRED_RULE_MIN_FILES) & (
        avg(condition.cast("int")) >= INFERRED_RULE_MIN_SUPPORT
    )


def _format_finding(label: str, condition: Column) -> Column:
    """Aggregate the names of a file's columns matching ``condition`` into a labeled message, or null if none match."""
    names = sort_array(
        collect_list(when(condition, struct("column_no", "column_name")))
    )["column_name"]
    return when(
        size(names) > 0, format_string(f"{label}: %s.", array_join(names, ", "))
    )
