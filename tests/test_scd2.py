"""Tests for SCD Type 2 merges, checked against a worked example and a batch-by-batch Python reference."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quayload.functions.literals import timestamp_literal
from quayload.operators import history_upkeep, scd2, skew
from quayload.operators.scd2 import HistoryColumns, HistorySpec
from quayload.queries.employees import EMPLOYEE_HISTORY_SPEC
from tests import brute_force
from tests.brute_force import END_OF_TIME
from tests.helpers import assert_rows_equal, settings

BATCH_SCHEMA = (
    "employee_id bigint, name string, department string, salary bigint, eff_date date"
)
HISTORY_SCHEMA = f"{BATCH_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
FEBRUARY = dt.datetime(2024, 2, 1)
MARCH = dt.datetime(2024, 3, 1)
OLD = dt.date(2024, 1, 1)
NEW = dt.date(2024, 2, 10)
NEWER = dt.date(2024, 2, 20)


def generate_skewed_rows(rng, count):
    """Generate rows with low-cardinality attributes, where about a third of the rows share one key."""
    value_pools = (
        [1, 1, 1, 2, 3, 4, 5, 6, None],
        ["a", None],
        ["x"],
        [1, 2],
        [OLD, NEW, None],
    )
    return [tuple(map(rng.choice, value_pools)) for _ in range(count)]


def generate_corrupt_history(rng, count):
    timestamps = [None, *[dt.datetime(2023, month, 1) for month in range(1, 13)]]
    return [
        (
            *row,
            rng.choice(timestamps),
            rng.choice([END_OF_TIME, *timestamps]),
            rng.choice([True, False, None]),
        )
        for row in generate_skewed_rows(rng, count)
    ]


def test_upsert_matches_worked_example(spark):
    # The employee data is synthetic.
    first_batch = [
        (1, "Ada", "Eng", 100),
        (2, "Bo", "Ops", 80),
        (3, "Cy", "Eng", 90),
        (4, "Di", None, 70),
        (5, "Ed", "Ops", 60),
    ]
    second_batch = [
        (1, "Ada", "Eng", 100, NEW),
        (2, "Bo", "Ops", 85, NEW),
        (2, "Bo", "Eng", 88, NEWER),
        (2, "Bo", "Law", 99, None),
        (4, "Di", "Ops", 70, NEW),
        (5, "Ed", "Ops", 55, dt.date(2023, 12, 1)),
        (6, "Flo", "Eng", 96, NEW),
        (6, "Flo", "Eng", 97, NEW),
        (None, "Nobody", "Ops", 1, NEW),
    ]
    target_df = spark.createDataFrame([], BATCH_SCHEMA)
    for rows, now in (
        ([(*row, OLD) for row in first_batch], FEBRUARY),
        (second_batch, MARCH),
        (second_batch, dt.datetime(2024, 4, 1)),
    ):
        merged_df = scd2.upsert(
            target_df,
            spark.createDataFrame(rows, BATCH_SCHEMA),
            EMPLOYEE_HISTORY_SPEC,
            timestamp_literal(str(now)),
        )
        target_df = spark.createDataFrame(merged_df.collect(), HISTORY_SCHEMA)
    assert_rows_equal(
        target_df,
        [
            (1, "Ada", "Eng", 100, OLD, FEBRUARY, END_OF_TIME, True),
            (2, "Bo", "Ops", 80, OLD, FEBRUARY, MARCH, False),
            (2, "Bo", "Eng", 88, NEWER, MARCH, END_OF_TIME, True),
            (3, "Cy", "Eng", 90, OLD, FEBRUARY, END_OF_TIME, True),
            (4, "Di", None, 70, OLD, FEBRUARY, MARCH, False),
            (4, "Di", "Ops", 70, NEW, MARCH, END_OF_TIME, True),
            (5, "Ed", "Ops", 60, OLD, FEBRUARY, MARCH, False),
            (5, "Ed", "Ops", 55, dt.date(2023, 12, 1), MARCH, END_OF_TIME, True),
            (6, "Flo", "Eng", 97, NEW, MARCH, END_OF_TIME, True),
        ],
    )


@pytest.mark.parametrize("seed", range(2))
def test_upsert_matches_expire_then_insert(spark, every_plan, seed):
    rng = random.Random(seed)
    history = generate_corrupt_history(rng, 150)
    batch = generate_skewed_rows(rng, 12)
    merge_args = (
        spark.createDataFrame(batch, BATCH_SCHEMA),
        EMPLOYEE_HISTORY_SPEC,
        timestamp_literal(str(MARCH)),
    )
    target_df = spark.createDataFrame(history, HISTORY_SCHEMA)
    expected = brute_force.scd2_upsert(history, batch, MARCH)
    assert_rows_equal(scd2.upsert(target_df, *merge_args), expected)
    assert_rows_equal(
        scd2.insert(scd2.expire(target_df, *merge_args), *merge_args), expected
    )


@pytest.mark.parametrize("seed", range(2))
def test_multi_load_upsert_matches_sequential_upserts(spark, every_plan, seed):
    rng = random.Random(seed)
    expected = history = generate_corrupt_history(rng, 60)
    staged_rows = []
    for load_id in range(60):
        batch, now = generate_skewed_rows(rng, rng.randrange(6)), MARCH + dt.timedelta(
            hours=load_id // 3
        )
        expected = brute_force.scd2_upsert(expected, batch, now)
        staged_rows += [(*row, now, load_id) for row in batch]
    loads_df = spark.createDataFrame(
        staged_rows, f"{BATCH_SCHEMA}, at timestamp_ntz, load_id int"
    )
    merged_df = scd2.upsert_loads(
        spark.createDataFrame(history, HISTORY_SCHEMA),
        loads_df,
        EMPLOYEE_HISTORY_SPEC,
        ["at", "load_id"],
        col("at"),
    )
    assert_rows_equal(merged_df, expected)


def test_detect_changes_shuffles_once_without_skew(spark, capsys):
    df = spark.range(60, numPartitions=4).selectExpr(
        "id % 10 AS key", "id DIV 30 AS value", "id DIV 10 AS step"
    )
    changes_df = scd2.detect_changes(
        df, HistorySpec(("key",), ("value",)), ["step"], col("step")
    )
    changes_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = [
        (key, *change) for key in range(10) for change in ((0, 0, 3), (1, 3, None))
    ]
    assert_rows_equal(changes_df.select("key", "value", "_from", "_until"), expected)


def test_detect_changes_slices_only_hot_keys(spark, monkeypatch):
    columns = "IF(id < 2000, -1, id) AS key", "id DIV 500 AS value", "id AS step"
    df = spark.range(2100, numPartitions=4).selectExpr(*columns)
    materialize = skew.materialize
    materialized_dfs = []

    def materialize_spy(sliced_df):
        materialized_dfs.append(materialize(sliced_df))
        return materialized_dfs[-1]

    monkeypatch.setattr(skew, "materialize", materialize_spy)
    with settings(spark, {skew.SLICE_ROWS_SETTING: "100"}):
        changes_df = scd2.detect_changes(
            df, HistorySpec(("key",), ("value",)), ["step"], col("step")
        )
    assert [sliced_df.count() for sliced_df in materialized_dfs] == [2000]
    hot_key_changes = [
        (-1, 0, 500),
        (-1, 500, 1000),
        (-1, 1000, 1500),
        (-1, 1500, None),
    ]
    assert_rows_equal(
        changes_df.select("key", "_from", "_until"),
        hot_key_changes + [(key, key, None) for key in range(2000, 2100)],
    )


ROW_STRATEGY = st.tuples(
    st.integers(1, 3),
    st.sampled_from([None, "", "a"]),
    st.none(),
    st.none(),
    st.sampled_from([OLD, NEW]),
)


@given(st.lists(st.lists(ROW_STRATEGY, min_size=1), min_size=2), st.integers(1, 5))
@examples(max_examples=6, deadline=None, database=None)
def test_upsert_preserves_history_integrity_and_closed_versions(
    spark, batches, partitions
):
    *earlier_batches, last_batch = batches
    timestamped_rows = [
        (*row, FEBRUARY + dt.timedelta(hours=hour))
        for hour, batch in enumerate(earlier_batches)
        for row in batch
    ]
    staged_df = spark.createDataFrame(
        timestamped_rows, f"{BATCH_SCHEMA}, at timestamp_ntz"
    ).repartition(partitions)
    before_df = scd2.build_history(staged_df, EMPLOYEE_HISTORY_SPEC, ["at"], col("at"))
    after_df = scd2.upsert(
        before_df,
        spark.createDataFrame(last_batch, BATCH_SCHEMA),
        EMPLOYEE_HISTORY_SPEC,
        timestamp_literal(str(MARCH)),
    )
    assert history_upkeep.audit_integrity(after_df, EMPLOYEE_HISTORY_SPEC).isEmpty()
    assert set(before_df.filter("NOT is_current").collect()) <= set(after_df.collect())


def test_repair_restores_integrity_and_is_idempotent(spark, every_plan):
    corrupt_df = spark.createDataFrame(
        generate_corrupt_history(random.Random(5), 200), HISTORY_SCHEMA
    )
    assert not history_upkeep.audit_integrity(
        corrupt_df, EMPLOYEE_HISTORY_SPEC
    ).isEmpty()
    repaired_df, rejected_df = history_upkeep.repair_history(
        corrupt_df, EMPLOYEE_HISTORY_SPEC
    )
    repaired_df = spark.createDataFrame(repaired_df.collect(), HISTORY_SCHEMA)
    assert history_upkeep.audit_integrity(repaired_df, EMPLOYEE_HISTORY_SPEC).isEmpty()
    assert_rows_equal(
        history_upkeep.repair_history(repaired_df, EMPLOYEE_HISTORY_SPEC)[0],
        repaired_df,
    )
    assert_rows_equal(
        rejected_df, corrupt_df.filter("employee_id IS NULL OR valid_from IS NULL")
    )


@pytest.mark.parametrize(
    ("present", "expected"),
    [
        ("1 AS id", (FEBRUARY, END_OF_TIME, True)),
        ("1 AS id, false AS live", (FEBRUARY, FEBRUARY, False)),
        ("1 AS id, TIMESTAMP_NTZ '2024-03-01' AS until", (FEBRUARY, MARCH, False)),
        ("1 AS id, TIMESTAMP_NTZ '2024-03-01' AS since", (MARCH, END_OF_TIME, True)),
    ],
)
def test_only_missing_history_columns_are_added(spark, present, expected):
    history_columns = HistoryColumns("since", "until", "live")
    history_df = scd2.add_history_columns(
        spark.sql(f"SELECT {present}"),
        timestamp_literal(str(FEBRUARY)),
        history_columns,
    )
    assert history_df.select(*history_columns.names).first() == expected


@pytest.mark.parametrize(
    ("keys", "message"),
    [([], "key column"), (["id", "name"], "attribute"), (["nope"], "no such")],
)
def test_history_spec_requires_valid_keys_and_attributes(keys, message):
    with pytest.raises(ValueError, match=message):
        HistorySpec.for_columns(["id", "name", "valid_from"], keys)
