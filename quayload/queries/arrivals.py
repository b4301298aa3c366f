"""Jobs for landing zone files, arrival notifications and file routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayload.operators import arrivals, duplicates, file_anomalies
from quayload.plans.drain import drain
from quayload.sources.landing import LandingTables
from quayload.sources.tables import read_table, read_tables
from quayload.sources.warehouse import Warehouse


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing zone object with its format and the size, content type and timestamp of its latest upload."""
    return arrivals.build_file_manifest(
        read_table(spark, data_dir, "landing_files")
    ).select(
        "bucket",
        "object_key",
        "upload_count",
        "file_id",
        "size_bytes",
        "content_type",
        "last_modified",
        "file_format",
    )


def parse_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each upload's bucket and object key from the notifications, skipping malformed message bodies."""
    notifications = arrivals.distinct_notifications(
        read_table(spark, data_dir, "arrival_messages")
    )
    return notifications.select(
        "message_id", "element_no", "sent_at", "bucket", "object_key"
    )


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each upload's extension, target table, and raw, archive and DDL locations."""
    return arrivals.route_files(read_table(spark, data_dir, "landing_files"))


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploads with notifications per object, since a file without a notification is never loaded."""
    return arrivals.reconcile(
        *read_tables(spark, data_dir, "landing_files", "arrival_messages")
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier CSV files, which would restore stale values if loaded."""
    return duplicates.find_redelivered_files(
        *read_tables(spark, data_dir, "landing_files", "csv_records")
    )


def archive_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw records of all text files in the landing zone and return per-file archive statistics."""
    zone = LandingTables(
        *read_tables(spark, data_dir, "landing_files", "csv_records", "json_lines")
    )
    files = arrivals.with_table_and_format(zone.list_files())
    archive = Warehouse.scratch(spark).text_archive()
    archive.add_files(files, zone.text_records(files))
    return archive.inventory()


def drain_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive CSV, JSON and Parquet uploads that have a notification, and report which objects are safe to delete."""
    zone = LandingTables(
        *read_tables(
            spark,
            data_dir,
            "landing_files",
            "csv_records",
            "json_lines",
            "employee_feed",
        )
    )
    return drain(
        Warehouse.scratch(spark), zone, read_table(spark, data_dir, "arrival_messages")
    )


def learned_file_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each upload's size, time of day and content against its feed's earlier files, and flag anomalies."""
    files, records = read_tables(spark, data_dir, "landing_files", "csv_records")
    return file_anomalies.score_files(
        file_anomalies.compute_file_metrics(
            arrivals.with_table_and_format(files), records
        )
    )
