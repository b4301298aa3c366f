"""Tests that streaming results match the batch operators regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from quayload.operators import arrivals, quality, scd2
from quayload.queries.employees import EMPLOYEE_COLUMNS, EMPLOYEE_HISTORY_SPEC
from quayload.sources.stored import StoredTable
from quayload.sources.tables import read_table
from quayload.streaming import arrivals as arrival_streams
from quayload.streaming import rows as row_streams
from quayload.streaming.deliveries import ingest_deliveries
from quayload.streaming.runner import read_parquet_stream
from tests.helpers import assert_rows_equal


class FailureInjector(StoredTable):
    """Table that fails its streaming query once just after committing batch 1 and once just before committing batch 2."""

    def __init__(self, spark, path):
        super().__init__(spark, path)
        self.interruptions = {1, 2}

    def _commit(self, mode, batch_id, *args):
        should_fail = batch_id in self.interruptions
        self.interruptions.discard(batch_id)
        if not should_fail or batch_id == 1:
            super()._commit(mode, batch_id, *args)
        if should_fail:
            raise OSError("made to fail")


@pytest.fixture
def feed(spark, odd_dir):
    return read_table(spark, odd_dir, "employee_feed")


@pytest.fixture
def messages(spark, odd_dir):
    return read_table(spark, odd_dir, "arrival_messages")


@pytest.fixture
def streamed(spark, tmp_path):
    """Provide a function that streams rows in three micro-batches, recovers from two failures and returns the table."""

    def run_stream(df, start_query):
        df.repartition(3).write.parquet(f"{tmp_path}/inbox")
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/inbox", df.schema, files_per_batch=1
        )
        table = FailureInjector(spark, f"{tmp_path}/table")
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="made to fail"):
                start_query(stream_df, table).awaitTermination()
        start_query(stream_df, table).awaitTermination()
        return table

    return run_stream


def test_deduplicates_rows_across_batches(feed, streamed):
    df = feed.select(*EMPLOYEE_COLUMNS[:3])
    assert_rows_equal(streamed(df, row_streams.drop_duplicates).read(), df.distinct())


def test_late_rows_do_not_overwrite_newer_rows(feed, streamed):
    df = feed.select(*EMPLOYEE_COLUMNS)
    table = streamed(
        df,
        lambda stream_df, table: row_streams.upsert_latest_per_key(
            stream_df, table, EMPLOYEE_HISTORY_SPEC
        ),
    )
    assert_rows_equal(
        table.read(), scd2.deduplicate_batch(df, EMPLOYEE_HISTORY_SPEC, "rows_seen")
    )


def test_column_checks_accumulate_across_batches(spark, odd_dir, streamed):
    payslips_df = read_table(spark, odd_dir, "payslips")
    assert_rows_equal(
        streamed(payslips_df, row_streams.check_columns).read(),
        quality.run_column_checks(payslips_df),
    )


def test_notifications_are_routed_exactly_once_and_unreadable_messages_are_logged(
    messages, streamed
):
    routed_table = streamed(messages, arrival_streams.route_arrivals)
    assert_rows_equal(
        routed_table.read(),
        arrivals.with_table_and_format(arrivals.distinct_notifications(messages)),
    )
    assert routed_table.read_log(arrival_streams.UNREADABLE).count() == 7


def test_notifications_are_counted_exactly_once(messages, streamed):
    grouped_notifications = arrivals.with_table_and_format(
        arrivals.distinct_notifications(messages)
    ).groupBy(to_date("sent_at"), "table_name")
    expected_df = grouped_notifications.agg(
        count("*"), count("*") - count("file_format"), F.max("sent_at")
    )
    assert_rows_equal(
        streamed(messages, arrival_streams.count_arrivals).read(), expected_df
    )
