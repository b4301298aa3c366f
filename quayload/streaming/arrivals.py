"""Streaming jobs for upload notifications. Messages can be redelivered arbitrarily late, so no watermark is used."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quayload.functions.object_keys import DEFAULT_LAYOUT, KeyLayout
from quayload.operators.arrivals import (
    explode_notifications,
    parse_notifications,
    with_table_and_format,
)
from quayload.plans.first_load import FeedOptions
from quayload.plans.ingest import ingest
from quayload.session import cached
from quayload.sources.landing import LandingZone
from quayload.sources.stored import StoredTable
from quayload.sources.warehouse import Warehouse
from quayload.streaming.runner import deduplicate_stream, start_table_stream, start

# The work list's dead-letter log, for messages whose body is not JSON with a Records array.
UNREADABLE = "unreadable"


def route_arrivals(
    messages: DataFrame,
    work_list: StoredTable,
    layout: KeyLayout = DEFAULT_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each notification to ``work_list`` exactly once, with its table name and file format."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as messages_df:
            malformed_df = messages_df.filter(
                parse_notifications(col("body"), messages_df.sparkSession).isNull()
            )
            routed_df = with_table_and_format(
                explode_notifications(messages_df), layout
            )
            work_list.append(routed_df, batch_id, **{UNREADABLE: malformed_df})

    return start_table_stream(
        work_list, deduplicate_stream(messages), write_batch, "update", interval
    )


def count_arrivals(
    messages: DataFrame,
    counts: StoredTable,
    layout: KeyLayout = DEFAULT_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain notification count, unsupported-format count and latest send time per day and table in ``counts``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = with_table_and_format(
            explode_notifications(batch_df), layout
        ).select(
            col("sent_at").cast("date").alias("arrival_day"),
            "table_name",
            lit(1).alias("notice_count"),
            col("file_format").isNull().cast("int").alias("unsupported_count"),
            col("sent_at").alias("last_sent_at"),
        )
        if counts.exists():
            counts_df = counts_df.unionByName(counts.read())
        totals_df = counts_df.groupBy("arrival_day", "table_name").agg(
            F.sum("notice_count").alias("notice_count"),
            F.sum("unsupported_count").alias("unsupported_count"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
        counts.replace(totals_df, batch_id)

    return start_table_stream(
        counts, deduplicate_stream(messages), write_batch, "update", interval
    )


def ingest_notifications(
    messages: DataFrame,
    warehouse: Warehouse,
    zone: LandingZone,
    options: Mapping[str, FeedOptions] | None = None,
    layout: KeyLayout = DEFAULT_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``plans.ingest`` on each micro-batch of notifications. The warehouse's ledger makes this idempotent."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest(warehouse, zone, batch_df, options=options, layout=layout)

    return start(
        messages,
        process_batch,
        f"{warehouse.root}/checkpoints/notifications",
        interval=interval,
    )
