"""Exact and approximate profiles of tables, files and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayload.operators import csv_quality, profile, sketches
from quayload.operators.profile import NUMERIC_SUMMARY
from quayload.operators.quality import has_too_many_missing
from quayload.plans.reports import update_sketches
from quayload.queries.employees import EMPLOYEE_COLUMNS
from quayload.session import new_work_folder
from quayload.sources.stored import StoredTable
from quayload.sources.tables import read_table


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the line items: shape, missing-value ratios, exact distinct counts and summary statistics."""
    metric_columns = (
        "row_count",
        "column_count",
        "missing_share",
        "distinct_count",
        "numeric_count",
    )
    return profile.profile(read_table(spark, data_dir, "lineitem")).select(
        "column_name", *metric_columns, *NUMERIC_SUMMARY
    )


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the payslips table."""
    return profile.shape(read_table(spark, data_dir, "payslips"))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or NaN values per payslips column, with the missing-value ratio rounded to three decimals."""
    return profile.compute_missing_shares(read_table(spark, data_dir, "payslips"))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each payslips column, excluding missing values."""
    value_counts = profile.compute_value_counts(read_table(spark, data_dir, "payslips"))
    return profile.summarize_value_counts(value_counts).select(
        "column_name", "distinct_count"
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric payslips column."""
    value_counts = profile.compute_value_counts(
        profile.select_numeric(read_table(spark, data_dir, "payslips"))
    )
    return profile.describe_values(value_counts).select(
        "column_name", "numeric_count", *NUMERIC_SUMMARY
    )


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and summary statistics for every column of every CSV file in one run."""
    return csv_quality.profile_files(read_table(spark, data_dir, "csv_records"))


def profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each employee column per delivery, alongside the previous delivery's metrics."""
    feed = read_table(spark, data_dir, "employee_feed")
    return profile.profile_deliveries(feed, "delivered_at", EMPLOYEE_COLUMNS).select(
        "delivered_at",
        "column_name",
        "row_count",
        "missing_count",
        "distinct_count",
        "missing_share",
        has_too_many_missing().alias("too_many_missing"),
        "previous_missing_share",
        "previous_distinct_count",
    )


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each payslips column and flag possible keys for an exact check."""
    return sketches.estimate_distinct(read_table(spark, data_dir, "payslips"))


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and approximate quartiles for each numeric payslips column in one pass."""
    return sketches.estimate_quartiles(read_table(spark, data_dir, "payslips"))


def approx_distinct_across_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per employee delivery and column, then estimate cumulative distinct counts from those alone."""
    sketch_table = StoredTable(spark, new_work_folder(spark, "sketches"))
    feed = read_table(spark, data_dir, "employee_feed").select(
        "delivered_at", "file_id", *EMPLOYEE_COLUMNS
    )
    update_sketches(sketch_table, feed, "delivered_at", file="file_id")
    return sketches.estimate_cumulative_distinct(sketch_table.read(), "delivered_at")
