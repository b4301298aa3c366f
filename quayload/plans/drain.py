"""Archive landing zone uploads that have an arrival notification, and report which objects are safe to delete.

This module deletes nothing. An object is marked removable only after all of its uploads have been read back from the
archive and verified against the source, so the zone's owner can safely delete the listed objects. The archive is shared
with ``ingest``, so neither job re-archives an upload that the other has archived.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from quayload.functions.object_keys import DEFAULT_LAYOUT, KeyLayout
from quayload.functions.values import content_digest
from quayload.operators import arrivals
from quayload.operators.arrivals import OBJECT, UPLOAD_ORDER
from quayload.plans import incremental, tables
from quayload.plans.retry import DEFAULT_RETRIES, Retries
from quayload.session import create_empty_df, materialize, run_concurrently
from quayload.sources.landing import LISTING_COLUMNS, LandingZone
from quayload.sources.warehouse import Warehouse

# Verdict for objects that are safe to delete; also the name of the landing listing's log that records them.
REMOVABLE = "removable"

_VERIFIED_SCHEMA = "file_id bigint, records bigint"

_log = logging.getLogger(__name__)


def drain(
    warehouse: Warehouse,
    zone: LandingZone,
    messages: DataFrame | None = None,
    layout: KeyLayout = DEFAULT_LAYOUT,
    retries: Retries = DEFAULT_RETRIES,
) -> DataFrame:
    """Archive supported uploads with a notification sent at or after upload time, or all if ``messages`` is None.

    Returns one row per object with ``upload_count``, ``archived_uploads``, ``archived_records``, ``removable_bytes`` and
    the first matching ``verdict``: 'unsupported'; 'not_archived', if archiving or verification failed; 'unannounced';
    'newer_upload', if only some uploads have a notification; or 'removable'. Uploads of non-removable objects are saved
    to ``warehouse.landing_listing()`` in the same write that logs the removable objects.
    """
    files = incremental.files_as_loads(
        arrivals.with_table_and_format(zone.list_files(), layout)
    )
    is_eligible = col("file_format").isNotNull()
    if messages is not None:
        latest_notifications = (
            arrivals.explode_notifications(messages)
            .groupBy(*OBJECT)
            .agg(F.max("sent_at").alias("announced_at"))
        )
        files = files.join(latest_notifications, OBJECT, "left")
        is_eligible &= col("announced_at") >= col("last_modified")
    files = materialize(files.withColumn("is_due", is_eligible))
    verified_files = _archive_and_verify(
        warehouse, zone, files.filter("is_due"), layout, retries
    )

    status_df = materialize(
        _get_removal_status(files.join(verified_files, "file_id", "left"))
    )
    removable_objects = status_df.filter(col("verdict") == REMOVABLE)
    remaining_files = files.join(removable_objects, OBJECT, "left_anti").select(
        *LISTING_COLUMNS
    )
    warehouse.landing_listing().replace(
        remaining_files,
        **{REMOVABLE: removable_objects.select(*OBJECT, "latest_upload.*")},
    )
    return status_df.drop("latest_upload")


def _get_removal_status(uploads: DataFrame) -> DataFrame:
    archived_count = count("records")
    latest_upload = F.max(struct(*UPLOAD_ORDER, "size_bytes"))
    verdict = (
        when(count("file_format") == 0, "unsupported")
        .when(archived_count < count_if("is_due"), "not_archived")
        .when(archived_count == 0, "unannounced")
        .when(archived_count < count("*"), "newer_upload")
        .otherwise(REMOVABLE)
    )
    return uploads.groupBy(*OBJECT).agg(
        count("*").alias("upload_count"),
        archived_count.alias("archived_uploads"),
        coalesce(F.sum("records"), lit(0)).alias("archived_records"),
        verdict.alias("verdict"),
        when(verdict == REMOVABLE, latest_upload["size_bytes"])
        .otherwise(0)
        .alias("removable_bytes"),
        latest_upload.alias("latest_upload"),
    )


def _archive_and_verify(
    warehouse: Warehouse,
    zone: LandingZone,
    eligible_files: DataFrame,
    layout: KeyLayout,
    retries: Retries,
) -> DataFrame:
    """Archive uploads and return ``(file_id, records)`` for the verified ones. A failed task does not stop the others."""
    empty_df = create_empty_df(warehouse.spark, _VERIFIED_SCHEMA)
    is_parquet = col("file_format") == "parquet"

    def archive_text(files: DataFrame) -> list[DataFrame]:
        records = zone.text_records(files)
        archived_dfs = warehouse.text_archive().add_files(files, records, layout)
        return [
            _verify_checksums(files, records, archived_dfs, ["record_no", "payload"])
        ]

    def archive_parquet(files: DataFrame, table_name: str) -> list[DataFrame]:
        def archive_batch(batch_files: DataFrame, source_df: DataFrame) -> None:
            content_df = source_df.withColumnRenamed("file_id", "load_id")
            archived_dfs = warehouse.archive(table_name).add(
                batch_files.select("load_id", "loaded_at"), content_df
            )
            verified_dfs.append(
                materialize(
                    _verify_checksums(batch_files, source_df, archived_dfs, ["content"])
                )
            )

        verified_dfs: list[DataFrame] = []
        zone.read_typed(files, archive_batch)
        return verified_dfs

    def run_with_retries(task: Callable[[], list[DataFrame]]) -> list[DataFrame]:
        try:
            return retries.run(task)
        except Exception as error:
            _log.error(
                "some uploads stay listed, since they could not be archived: %s", error
            )
            return []

    feeds = {
        feed
        for (feed,) in eligible_files.select(when(is_parquet, col("table_name")))
        .distinct()
        .collect()
    }
    tasks = (
        [partial(archive_text, eligible_files.filter(~is_parquet))]
        if None in feeds
        else []
    )
    for feed, table_name in tables.table_names(
        warehouse, sorted(feeds - {None})
    ).items():
        tasks.append(
            partial(
                archive_parquet,
                eligible_files.filter(is_parquet & (col("table_name") == feed)),
                table_name,
            )
        )
    results = run_concurrently(
        warehouse.spark, [partial(run_with_retries, task) for task in tasks]
    )
    return reduce(
        DataFrame.union, [df for result in results for df in result], empty_df
    )


def _verify_checksums(
    files: DataFrame,
    source_df: DataFrame,
    archived_dfs: Sequence[DataFrame],
    content_columns: Sequence[str],
) -> DataFrame:
    """Return the ID and record count of files whose source and archive checksums match.

    Checksums cover ``content_columns``, and only records in the file's own format are compared.
    """

    def compute_checksums(df: DataFrame, id_column: str) -> DataFrame:
        file_format = (
            col("record_format") if "record_format" in df.columns else lit("parquet")
        )
        grouped = df.groupBy(
            col(id_column).alias("file_id"), file_format.alias("file_format")
        )
        return grouped.agg(
            content_digest(df.schema[name] for name in content_columns), count("*")
        )

    join_keys = ["file_id", "file_format"]
    source_checksums = compute_checksums(source_df, "file_id").toDF(
        *join_keys, "sent", "_"
    )
    archive_checksums = reduce(
        DataFrame.union, [compute_checksums(df, "load_id") for df in archived_dfs]
    ).toDF(*join_keys, "kept", "records")
    joined_df = files.join(source_checksums, join_keys, "left").join(
        archive_checksums, join_keys, "left"
    )
    return joined_df.filter(col("sent").eqNullSafe(col("kept"))).select(
        "file_id", coalesce("records", lit(0))
    )
