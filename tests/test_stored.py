"""Tests that writes are atomic and that failed steps can be retried."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    assert_true,
    col,
    input_file_name,
    least,
    lit,
    nullif,
    raise_error,
)

from quayload.functions.literals import timestamp_literal
from quayload.operators.history_upkeep import summarize_load
from quayload.operators.scd2 import HistorySpec
from quayload.plans import history
from quayload.session import get_shared_folder
from quayload.sources.stored import HistoryTable, StoredTable
from tests.helpers import assert_rows_equal

SPEC = HistorySpec(keys=("id",), tracked=("level",))


def create_levels_df(spark, max_level):
    return spark.range(4).select(
        nullif("id", lit(0)).alias("id"), least("id", lit(max_level)).alias("level")
    )


def test_replace_overwrites_appended_rows_and_preserves_logs(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists() and table.read_log("notes") is None
    table.append(spark.range(2), notes=spark.range(1))
    table.append(spark.range(2, 3))
    before_df = table.read()
    table.replace(before_df.filter("id > 0"), notes=spark.range(1, 2))
    assert_rows_equal(before_df, [(0,), (1,), (2,)])
    assert_rows_equal(table.read(), [(1,), (2,)])
    assert_rows_equal(table.read_log("notes").select("id"), [(0,), (1,)])
    with pytest.raises(ValueError, match="already past"):
        table.append(spark.range(1), number=2)


def test_rows_are_not_committed_when_log_write_fails(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="made to fail"):
        table.append(
            spark.range(2),
            notes=spark.range(1).filter(raise_error(lit("made to fail")).isNull()),
        )
    assert not table.exists()


def test_failed_merge_leaves_target_unchanged_and_retry_is_idempotent(spark, tmp_path):
    now = timestamp_literal("2024-02-01")

    class FailingHistoryTable(HistoryTable):
        def update(self, df, keys, **logs):
            fail_on_new_version = assert_true(
                col("valid_from") != now, "made to fail"
            ).isNull()
            super().update(df.filter(fail_on_new_version), keys, **logs)

    table = HistoryTable(spark, str(tmp_path))
    history.merge_batch(
        table, create_levels_df(spark, 1), SPEC, timestamp_literal("2024-01-01")
    )
    with pytest.raises(Exception, match="made to fail"):
        history.merge_batch(
            FailingHistoryTable(spark, table.path),
            create_levels_df(spark, 2),
            SPEC,
            now,
        )
    assert summarize_load(table.read(), now).first() == (3, 3, 0, 0)
    for _ in range(2):
        history.merge_batch(
            HistoryTable(spark, table.path), create_levels_df(spark, 2), SPEC, now
        )
        assert summarize_load(table.read(), now).first() == (5, 3, 2, 2)


def test_merges_do_not_rewrite_closed_versions(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path))
    for level in (1, 2, 3):
        history.merge_batch(
            table,
            create_levels_df(spark, level),
            SPEC,
            timestamp_literal(f"2024-0{level}-01"),
        )
    assert table.read().count() == 6
    assert [table.read_commit(commit).count() for commit in table.commits()] == [
        3,
        4,
        2,
    ]

    before_df = table.read()
    assert (
        not table.compact(max_writes=3)
        and table.compact(max_writes=2)
        and len(table.live_commits()) == 1
    )
    assert_rows_equal(table.read(), before_df)
    live_files = {row[0] for row in table.read().select(input_file_name()).collect()}
    superseded = table.superseded_folders()
    assert len(superseded) == 3 and not any(
        folder in file for folder in superseded for file in live_files
    )


def test_history_columns_are_added_to_existing_table_only_once(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path))
    table.replace(create_levels_df(spark, 1).dropna())
    report = history.merge_batch(
        table, create_levels_df(spark, 1), SPEC, timestamp_literal("2024-01-01")
    )
    assert report == (("id",), ("level",), ("valid_from", "valid_to", "is_current"))
    assert_rows_equal(
        table.read_log(history.KEYLESS_ROWS).select("id", "level"), [(None, 0)]
    )
    commits = table.commits()
    assert history.add_history_columns(table, timestamp_literal("2024-02-01")) == ()
    assert table.commits() == commits


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def create_stub_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert get_shared_folder(create_stub_session("hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(create_stub_session(None))
