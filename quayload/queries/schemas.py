"""Queries for inferring the schemas of new feeds and validating later files against them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from quayload.operators import (
    arrivals,
    csv_files,
    csv_validation,
    feed_checks,
    inference,
    learned_types,
)
from quayload.plans import tables
from quayload.session import materialize, new_work_folder
from quayload.sources.stored import StoredTable
from quayload.sources.tables import read_table, read_tables
from quayload.sources.warehouse import Warehouse

# Hold out the columns of one in every N files to evaluate the column type model.
HOLD_OUT_EVERY = 5

_log = logging.getLogger(__name__)


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw CSV header field to a snake_case column name that is unique within its file."""
    return csv_files.column_names(read_table(spark, data_dir, "csv_records")).drop(
        "width"
    )


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    return csv_files.infer_schemas(read_table(spark, data_dir, "csv_records"))


def infer_temporal_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect date and timestamp columns in the staff sheet and count the values that match each format."""
    type_stats = inference.infer_types(read_table(spark, data_dir, "staff_sheet"))
    count_columns = ("value_count", "iso_dates", "dmy_dates", "timed_values")
    return type_stats.select(
        "column_name", *count_columns, inference.temporal_type().alias("data_type")
    )


def infer_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each staff sheet column's narrowest lossless type (bigint, decimal or double), falling back to string."""
    return inference.infer_types(read_table(spark, data_dir, "staff_sheet")).select(
        "column_name",
        "value_count",
        (col("value_count") - col("numbers")).alias("non_numeric"),
        "integer_digits",
        "max_scale",
        coalesce(inference.numeric_type(), lit("string")).alias("data_type"),
    )


def infer_ndjson_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level fields of each NDJSON file with their occurrence counts, null counts and JSON types."""
    return inference.infer_json_fields(
        read_table(spark, data_dir, "json_lines"), "payload", by=["file_id"]
    )


def sample_inference_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV columns whose type would be inferred incorrectly from the file's first 100 records."""
    return csv_files.find_sample_type_mismatches(
        read_table(spark, data_dir, "csv_records")
    )


def first_file_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns where the type inferred from the feed's first CSV file would reject later files."""
    files, records, _ = _read_files_records_and_catalog(spark, data_dir)
    return feed_checks.find_first_file_type_conflicts(files, records)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between CSV headers and declared table columns that could misalign values in a positional load."""
    return csv_validation.detect_schema_drift(
        *_read_files_records_and_catalog(spark, data_dir)
    )


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records that violate their table's declared schema, with reasons, and save their raw bytes."""
    error_table = StoredTable(spark, new_work_folder(spark, "load_errors"))
    error_table.replace(
        csv_validation.load_errors(*_read_files_records_and_catalog(spark, data_dir))
    )
    return error_table.read().drop("payload")


def create_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create staging and target tables for each new feed from its first CSV file, and return the column definitions."""
    column_definitions = materialize(
        tables.describe_new_feeds(*_read_files_records_and_catalog(spark, data_dir))
    )
    tables.create_described_tables(Warehouse.scratch(spark), column_definitions)
    return column_definitions.drop("header_text")


def learned_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each CSV column's type with a model trained on the declared tables, and report its test accuracy."""
    files, records, catalog = _read_files_records_and_catalog(spark, data_dir)
    declared_types = catalog.select(
        "table_name", "column_no", col("data_type").alias("declared_type")
    )
    split = (
        when(col("declared_type").isNull(), "unlabelled")
        .when(col("file_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    dataset = materialize(
        learned_types.extract_column_tokens(records)
        .join(files, "file_id")
        .join(declared_types, ["table_name", "column_no"], "left")
        .select(
            "file_id", "column_no", "declared_type", split.alias("split_name"), "words"
        )
    )
    model = learned_types.ColumnTypeModel.fit(
        dataset.filter(col("split_name") == "train"), "declared_type"
    )
    predictions = model.predict(dataset).drop("words")

    report = StoredTable(spark, new_work_folder(spark, "test_accuracy"))
    report.replace(
        learned_types.accuracy(
            predictions.filter(col("split_name") == "test"), "declared_type"
        )
    )
    _log.info("on %d held-out columns the accuracy is %s", *report.read().first())
    return predictions


def _read_files_records_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    files, records, catalog = read_tables(
        spark, data_dir, "landing_files", "csv_records", "catalog_columns"
    )
    return arrivals.with_table_and_format(files), records, catalog
