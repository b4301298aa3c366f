"""Read Parquet tables by name from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas for the landing zone tables. All other schemas are inferred from the Parquet files.
DECLARED_SCHEMAS = {
    "arrival_messages": "message_id bigint, sent_at timestamp_ntz, body string",
    "landing_files": (
        "file_id bigint, bucket string, object_key string, size_bytes bigint, content_type string, "
        "last_modified timestamp_ntz"
    ),
    "csv_records": "file_id bigint, record_no bigint, payload binary",
    "json_lines": "file_id bigint, line_no bigint, payload string",
    "catalog_columns": "table_name string, column_no int, column_name string, data_type string, is_key boolean",
    "quality_rules": "table_name string, column_name string, rule_name string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to the table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each table in ``names`` with ``read_table``."""
    return [read_table(spark, data_dir, name) for name in names]
