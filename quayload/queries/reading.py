"""Queries for reading, cleansing, casting and writing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit
from pyspark.sql.types import StructType

from quayload.functions import text
from quayload.functions.json_text import as_array, as_bigint, as_string
from quayload.operators import cleansing, csv_files, json_lines, previews, profile
from quayload.operators.json_lines import JsonField
from quayload.plans.reports import write_cleaned_copy
from quayload.queries.employees import EMPLOYEE_COLUMNS, EMPLOYEE_HISTORY_SPEC
from quayload.session import new_work_folder
from quayload.sources import files
from quayload.sources.tables import read_table, get_table_path
from quayload.sources.warehouse import Warehouse

EMPLOYEE_JSON_FIELDS = {
    "employee_id": JsonField(("employee_id",), as_bigint),
    "name": JsonField(("name",), as_string),
    "department": JsonField(("department",), as_string),
    "salary": JsonField(("salary",), as_bigint),
    "eff_date": JsonField(("eff_date",), as_string),
    "office_site": JsonField(("office", "site"), as_string),
    "skill_count": JsonField(("skills",), lambda skills: array_size(as_array(skills))),
}

STAFF_SCHEMA = (
    "badge_no bigint, base_salary decimal(38,2), accrual_rate double, card_serial decimal(38,0), born_on date, "
    "review_on date, last_seen timestamp_ntz, works_remote boolean, pay_grade bigint"
)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV field with its header, mapping tokens such as NA to null, and save malformed records."""
    fields, malformed_records = csv_files.scan(
        read_table(spark, data_dir, "csv_records")
    )
    malformed_records.write.parquet(new_work_folder(spark, "unreadable_records"))
    return fields


def scan_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the declared employee fields, including nested ones, from NDJSON and flag lines that are not objects."""
    return json_lines.parse_json_lines(
        read_table(spark, data_dir, "json_lines"), EMPLOYEE_JSON_FIELDS
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payslips Parquet data using its embedded schema, including arrays and structs."""
    return files.read_delivery(spark, get_table_path(data_dir, "payslips"), "parquet")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 100 data records of each CSV file as text."""
    return csv_files.first_records(read_table(spark, data_dir, "csv_records"))


def preview_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 100 rows of each NDJSON and Parquet file as JSON and CSV text, to help choose column types."""
    json_preview = previews.preview_lines(read_table(spark, data_dir, "json_lines"))
    parquet_preview = previews.preview_rows(
        read_table(spark, data_dir, "employee_feed").select(
            "file_id", *EMPLOYEE_COLUMNS
        )
    )
    return json_preview.select(lit("json").alias("file_format"), "*").unionByName(
        parquet_preview.withColumn("file_format", lit("parquet")),
        allowMissingColumns=True,
    )


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the integer, decimal and floating-point payslip columns. Other columns are pruned from the scan."""
    return profile.select_numeric(read_table(spark, data_dir, "payslips"))


def replace_invalid_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records that contain invalid UTF-8, replacing each invalid byte with '?'."""
    return csv_files.repair_invalid_utf8(read_table(spark, data_dir, "csv_records"))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty or whitespace-only staff sheet values to null, leaving other values untrimmed."""
    return cleansing.map_text_columns(
        read_table(spark, data_dir, "staff_sheet"), text.blank_to_null
    )


def trim_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim trailing whitespace from staff sheet values. Blank values become empty strings, not null."""
    return cleansing.map_text_columns(
        read_table(spark, data_dir, "staff_sheet"), text.trim_blanks
    )


def cleanse_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply load-time cleansing to the staff sheet: trim trailing whitespace, then convert empty strings to null."""
    return cleansing.map_text_columns(
        read_table(spark, data_dir, "staff_sheet"), text.cleanse
    )


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast the staff sheet to its target schema, listing for each row the columns that would fail a load."""
    return cleansing.cast_to_schema(
        read_table(spark, data_dir, "staff_sheet"), StructType.fromDDL(STAFF_SCHEMA)
    )


def render_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged employee row with its CSV and JSON serializations."""
    return cleansing.render_rows(read_table(spark, data_dir, "employee_staging"))


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a conventional hash and a null-safe hash of the tracked attributes to each staged employee row."""
    return cleansing.fingerprint_rows(
        read_table(spark, data_dir, "employee_staging"), EMPLOYEE_HISTORY_SPEC.tracked
    )


def sink_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated staff sheet as CSV with a header, then read it back."""
    return write_cleaned_copy(
        Warehouse.scratch(spark),
        "staff_sheet",
        read_table(spark, data_dir, "staff_sheet"),
    )
