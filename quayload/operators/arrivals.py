"""Process upload notifications and landing zone file listings.

``messages_df`` has ``message_id`` and a JSON ``body``; a queue may deliver a message more than once. ``files_df`` has
one row per upload: ``file_id``, ``bucket``, ``object_key``, ``size_bytes``, ``content_type`` and ``last_modified``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    transform,
    try_variant_get,
    when,
)

from quayload.functions import json_text, object_keys
from quayload.functions.names import snake_case
from quayload.functions.object_keys import (
    DEFAULT_LAYOUT,
    FILE_FORMATS,
    UNKNOWN_CONTENT_TYPE,
    KeyLayout,
)
from quayload.operators.scd2 import get_latest_per_key

OBJECT = ["bucket", "object_key"]
UPLOAD_ORDER = ["last_modified", "file_id"]


def earliest_file_id() -> Column:
    """Return an aggregate expression for the ``file_id`` of the earliest upload by ``UPLOAD_ORDER``."""
    return F.min(struct(*UPLOAD_ORDER))["file_id"]


def parse_notifications(body: Column, spark: SparkSession) -> Column:
    """Parse a message body into an array of ``(element_no, bucket, object_key)`` notifications.

    Returns null unless the body is JSON with a ``Records`` array.
    """

    def parse_notification(element: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("element_no"),
            json_text.as_string(
                try_variant_get(element, "$.s3.bucket.name", "variant")
            ).alias("bucket"),
            json_text.as_string(
                try_variant_get(element, "$.s3.object.key", "variant")
            ).alias("object_key"),
        )

    elements = json_text.as_array(
        json_text.get_value_at_path(json_text.parse_object(body, spark), "Records")
    )
    notifications = transform(elements, parse_notification)
    return F.filter(
        notifications, lambda x: x["bucket"].isNotNull() & x["object_key"].isNotNull()
    )


def explode_notifications(messages_df: DataFrame) -> DataFrame:
    """Explode each message into one row per notification and drop the body."""
    return messages_df.select(
        "*", inline(parse_notifications(col("body"), messages_df.sparkSession))
    ).drop("body")


def distinct_notifications(messages_df: DataFrame) -> DataFrame:
    """Return one row per notification, deduplicating redelivered messages."""
    return explode_notifications(messages_df).distinct()


def with_table_and_format(
    objects_df: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add the target ``table_name`` and the ``file_format`` (null if unsupported) for each ``object_key``.

    The format is inferred from the key's extension unless ``objects_df`` already has a ``file_format`` column.
    """
    key = col("object_key")
    file_format = (
        col("file_format")
        if "file_format" in objects_df.columns
        else object_keys.file_format(key)
    )
    return objects_df.withColumns(
        {"table_name": layout.table_name(key), "file_format": file_format}
    )


def route_files(files_df: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each upload's extension, target table, and raw, archive and table definition locations."""
    key = col("object_key")
    extension = object_keys.extension(key)
    return files_df.select(
        "file_id",
        extension.alias("extension"),
        layout.table_name(key).alias("table_name"),
        snake_case(layout.table_name(key)).alias("safe_name"),
        layout.uri(col("bucket"), key).alias("raw_uri"),
        layout.archive_key(key).alias("archive_key"),
        layout.definition_key(key).alias("ddl_key"),
        extension.isin([f".{name}" for name in FILE_FORMATS]).alias("is_supported"),
    )


def build_file_manifest(files_df: DataFrame) -> DataFrame:
    """Return each object's latest upload with its ``upload_count`` and a ``file_format`` based only on the key."""
    return get_latest_per_key(
        files_df, OBJECT, UPLOAD_ORDER, count_as="upload_count"
    ).withColumns(
        {
            "content_type": coalesce("content_type", lit(UNKNOWN_CONTENT_TYPE)),
            "file_format": object_keys.file_format(col("object_key")),
        }
    )


def notified_objects(messages_df: DataFrame) -> DataFrame:
    """Return the distinct ``(bucket, object_key)`` pairs referenced by notifications."""
    return explode_notifications(messages_df).select(*OBJECT).distinct()


def reconcile(files_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Compare upload and notification counts per object and classify the result in ``finding``."""
    upload_count = col("upload_count")
    notification_count = col("notice_count")
    finding = (
        when(upload_count == 0, "no_file")
        .when(notification_count == 0, "unannounced")
        .when(upload_count == notification_count, "matched")
        .otherwise("count_differs")
    )
    return (
        files_df.select(*OBJECT, lit(True).alias("is_upload"))
        .union(distinct_notifications(messages_df).select(*OBJECT, lit(False)))
        .groupBy(*OBJECT)
        .agg(
            count_if("is_upload").alias("upload_count"),
            count_if(~col("is_upload")).alias("notice_count"),
        )
        .withColumn("finding", finding)
    )
