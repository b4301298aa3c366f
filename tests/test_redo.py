"""Tests for late-arriving rows, delivery rollbacks and write amplification. All employee data is synthetic."""

from __future__ import annotations

import datetime as dt

import pytest

from quayload.functions.literals import timestamp_literal
from quayload.plans import history
from quayload.queries.employees import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_HISTORY_SPEC,
    EMPLOYEES,
)
from quayload.sources.stored import StoredTable
from quayload.streaming.deliveries import ingest_deliveries
from quayload.streaming.rows import upsert_latest_per_key
from quayload.streaming.runner import read_parquet_stream
from tests.helpers import assert_rows_equal

FEED_SCHEMA = "employee_id bigint, name string, department string, salary bigint, eff_date date, delivered_at timestamp_ntz"


def make_march_timestamp(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, day)


def feed(spark, *rows):
    """Build an employee feed DataFrame from (delivery day, employee ID, salary) tuples."""
    return spark.createDataFrame(
        [
            (key, "A", None, salary, None, make_march_timestamp(day))
            for day, key, salary in rows
        ],
        FEED_SCHEMA,
    )


def assert_versions(warehouse, expected):
    """Assert that the history matches ``expected``, both through the catalog and directly from the files.

    Each expected row is (employee ID, salary, ``valid_from`` day, ``valid_to`` day or None if current).
    """
    valid_to_day_expr = "if(is_current AND year(valid_to) = 9999, NULL, day(valid_to))"
    for history_df in (
        warehouse.history(EMPLOYEES.name),
        warehouse.target(EMPLOYEES.name).read(),
    ):
        assert_rows_equal(
            history_df.selectExpr(
                "employee_id", "salary", "day(valid_from)", valid_to_day_expr
            ),
            expected,
        )


def read_latest_commit(table):
    return table.read_commit(table.commits()[-1])


def test_split_delivery_preserves_history_from_other_writers(
    spark, warehouse, tmp_path
):
    def run_batch_merge(day, *rows):
        staged_df = feed(spark, *[(day, *row) for row in rows]).select(
            *EMPLOYEE_COLUMNS
        )
        history.merge_batch(
            warehouse.target(EMPLOYEES.name),
            staged_df,
            EMPLOYEE_HISTORY_SPEC,
            timestamp_literal(str(make_march_timestamp(day))),
        )

    def run_stream(*rows):
        feed(spark, *rows).write.mode("append").parquet(str(tmp_path))
        stream_df = read_parquet_stream(spark, str(tmp_path), FEED_SCHEMA)
        ingest_deliveries(
            stream_df, warehouse, EMPLOYEES, "delivered_at"
        ).awaitTermination()

    run_batch_merge(1, (1, 10), (2, 20))
    run_stream((4, 1, 11))
    run_batch_merge(6, (1, 13))
    run_stream((4, 1, 12))
    assert_versions(
        warehouse, [(1, 10, 1, 4), (1, 12, 4, 6), (1, 13, 6, None), (2, 20, 1, None)]
    )


def test_streaming_upsert_writes_only_batch_keys_until_compaction(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    write_stats = []
    for salary, keys in enumerate([range(300), [7], [8]]):
        feed(spark, *[(1, key, salary) for key in keys]).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", FEED_SCHEMA)
        upsert_latest_per_key(
            stream_df, table, EMPLOYEE_HISTORY_SPEC, max_writes=2
        ).awaitTermination()
        write_stats.append(
            (
                read_latest_commit(table).count(),
                table.read().count(),
                len(table.live_commits()),
            )
        )
    assert write_stats == [(300, 300, 1), (1, 300, 2), (300, 300, 1)]
