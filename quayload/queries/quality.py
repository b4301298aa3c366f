"""Data quality queries: rule validation, built-in checks, deduplication and key discovery."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, explode, inline, lit, size

from quayload.operators import (
    arrivals,
    csv_quality,
    duplicates,
    feed_checks,
    keys,
    quality,
)
from quayload.operators.profile import NUMERIC_SUMMARY
from quayload.plans import reports
from quayload.queries.employees import EMPLOYEE_COLUMNS
from quayload.session import new_work_folder, create_single_row_df
from quayload.sources.landing import list_files
from quayload.sources.tables import read_table, read_tables, get_table_path
from quayload.sources.warehouse import Warehouse

TABLES_WITH_RULES = ("payslips", "staff_sheet", "employee_feed", "employee_staging")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full quality job on the payslips, write the cleaned copy and report, and return the report."""
    payslips, rules = _read_payslips_and_rules(spark, data_dir)
    files = list_files(spark, get_table_path(data_dir, "payslips"))
    return reports.check_rows(
        Warehouse.scratch(spark), "payslips", payslips, files, rules
    ).select(
        "column_name",
        "row_count",
        "missing_share",
        "distinct_count",
        *NUMERIC_SUMMARY,
        "is_constant",
        "too_many_missing",
        "not_null_ok",
        "unique_ok",
        "failed",
        "duplicates_removed",
        "is_candidate_key",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payslips column for missing values."""
    return quality.check_not_null(read_table(spark, data_dir, "payslips"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each orders column for uniqueness. One missing value is allowed; two or more count as duplicates."""
    return quality.check_unique(read_table(spark, data_dir, "orders"))


def check_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payslips columns with exactly one distinct non-missing value."""
    return quality.check_constant(read_table(spark, data_dir, "payslips"))


def check_missing_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payslips columns with more than 30% missing values."""
    return quality.check_missing_threshold(read_table(spark, data_dir, "payslips"))


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the payslips for exact duplicate rows."""
    return quality.check_duplicate_rows(read_table(spark, data_dir, "payslips"))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate user-defined rules against their tables, counting violations before and after deduplication."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLES_WITH_RULES}
    return quality.check_rule_table(
        read_table(spark, data_dir, "quality_rules"), tables
    )


def rule_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid payslips separately, and return one row per invalid record and violated rule."""
    payslips, rules = _read_payslips_and_rules(spark, data_dir)
    _, invalid_df = reports.separate_violations(
        payslips, rules, new_work_folder(spark, "payslips")
    )
    return invalid_df.select("payslip_id", "employee_id", inline("broken_rules"))


def check_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the built-in checks on every CSV file: constant columns, sparse columns and duplicate rows."""
    return csv_quality.check_files(read_table(spark, data_dir, "csv_records"))


def explain_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text report per CSV file: shape, keys, failed checks and deviations from its feed's baseline."""
    files, records = read_tables(spark, data_dir, "landing_files", "csv_records")
    return feed_checks.build_file_reports(
        arrivals.with_table_and_format(files), records
    )


def clean_and_detect_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of every CSV file and report its candidate key columns."""
    deduplicated_df, summary = csv_quality.clean_files(
        read_table(spark, data_dir, "csv_records")
    )
    Warehouse.scratch(spark).cleaned_records().replace(deduplicated_df)
    return summary


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest not-null and uniqueness rules that four tables already satisfy, for validating future deliveries."""
    return _apply_to_tables(
        spark,
        data_dir,
        ("customer", "orders", "payslips", "employee_staging"),
        quality.suggest_rules,
    )


def detect_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-column candidate keys in five tables after deduplication."""
    return _apply_to_tables(
        spark,
        data_dir,
        ("customer", "supplier", "part", "orders", "payslips"),
        keys.candidate_keys,
    )


def discover_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal column combinations that uniquely identify the deduplicated payslips."""
    minimal_keys = keys.minimal_keys(read_table(spark, data_dir, "payslips"))
    key_lists = lit([list(key) for key in minimal_keys]).cast("array<array<string>>")
    keys_df = create_single_row_df(spark, explode(key_lists).alias("key"))
    return keys_df.select(
        array_join("key", ",").alias("key_columns"), size("key").alias("key_size")
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the line item primary key (order key, line number). The result is empty if it is valid."""
    return keys.key_violations(
        read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the employee feed, adding an occurrence count to each row."""
    return duplicates.count_copies(
        read_table(spark, data_dir, "employee_feed"), count_as="copies"
    )


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained rows, removed duplicates and previously delivered rows for each employee delivery."""
    feed = read_table(spark, data_dir, "employee_feed").select(
        "delivered_at", *EMPLOYEE_COLUMNS
    )
    return duplicates.delivery_dedup_stats(feed, "delivered_at")


def _read_payslips_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[quality.Rule]]:
    payslips = read_table(spark, data_dir, "payslips")
    rules = quality.get_valid_rules(
        read_table(spark, data_dir, "quality_rules"), {"payslips": payslips.columns}
    )
    return payslips, rules["payslips"]


def _apply_to_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: tuple[str, ...],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    results = {
        name: transform(read_table(spark, data_dir, name)) for name in table_names
    }
    labeled_results = [
        result.select(lit(name).alias("table_name"), "*")
        for name, result in results.items()
    ]
    return reduce(DataFrame.union, labeled_results)
