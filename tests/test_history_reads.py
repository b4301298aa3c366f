"""Tests comparing point-in-time reads of random overlapping and nested SCD2 versions with a brute-force scan."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from quayload.operators import history_reads
from quayload.operators.as_of_join import as_of_join
from quayload.operators.scd2 import HistorySpec
from quayload.operators.skew import SLICE_ROWS_SETTING
from quayload.queries import history, history_sql
from tests.brute_force import END_OF_TIME, nulls_lowest
from tests.helpers import assert_matches_sql, assert_rows_equal, settings

SPEC = HistorySpec(keys=("id",), tracked=("team", "pay"))
VERSIONS_SCHEMA = (
    "id int, valid_from timestamp_ntz, team string, pay int, valid_to timestamp_ntz"
)
KEYS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, None]


def day(step):
    return dt.datetime(2010, 1, 1) + dt.timedelta(days=10 * step)


def generate_random_versions(rng):
    intervals = [
        (start, start + rng.choice([-1, 0, 1, 2, 3, 9, 60]))
        for start in rng.choices(range(500), k=300)
    ]
    versions = [
        (
            rng.choice(KEYS),
            day(start),
            rng.choice(["a", "b", None]),
            rng.choice([1, None]),
            day(end),
        )
        for start, end in intervals
    ]
    nested = [(9, day(depth), "a", depth, day(400 - 3 * depth)) for depth in range(100)]
    same_start = [
        (10, day(5), "a", rng.randrange(50), day(end)) for end in range(0, 400, 10)
    ]
    open_ended = [(11, day(7 * i), "b", i, END_OF_TIME) for i in range(40)]
    return [
        *versions,
        *versions[:20],
        *nested,
        *same_start,
        *open_ended,
        (1, None, "a", 1, END_OF_TIME),
        (1, day(0), "a", 1, None),
    ]


def covering(versions, key, as_of):
    matches = [
        row[1:4]
        for row in versions
        if None not in (key, as_of, row[1], row[4])
        and row[0] == key
        and row[1] <= as_of < row[4]
    ]
    return max(matches, key=nulls_lowest, default=None)


@pytest.mark.parametrize("slice_rows", [2, 25, 1_000_000])
def test_as_of_join_selects_latest_valid_version(spark, slice_rows):
    rng = random.Random(slice_rows)
    versions = generate_random_versions(rng)
    facts = [
        (key, day(step))
        for key in (1, 2, 9, 10, 11, 99, None)
        for step in range(-1, 560, 1 + (key != 1))
    ]
    facts += [(1, None), *[(9, day(250))] * 200]
    expected = []
    for key, as_of in facts:
        valid_from, team, pay = covering(versions, key, as_of) or (None, None, None)
        expected.append((key, as_of, team, pay, valid_from))
    with settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        facts_df = spark.createDataFrame(facts, "id int, at timestamp_ntz")
        history_df = spark.createDataFrame(versions, VERSIONS_SCHEMA)
        assert_rows_equal(
            as_of_join(facts_df, history_df, SPEC, "at", SPEC.tracked), expected
        )


def test_monthly_totals_across_multiple_bitmasks(spark):
    versions = generate_random_versions(random.Random(3))
    pay_by_group = defaultdict(list)
    for month in range(2, 170):
        month_start = dt.datetime(2010 + month // 12, month % 12 + 1, 1)
        for key in range(12):
            if version := covering(versions, key, month_start):
                pay_by_group[month_start.date(), version[1]].append(version[2])
    expected = [
        (
            *group,
            len(pays),
            (
                sum(non_null)
                if (non_null := [pay for pay in pays if pay is not None])
                else None
            ),
        )
        for group, pays in pay_by_group.items()
    ]
    history_df = spark.createDataFrame(versions, VERSIONS_SCHEMA)
    assert_rows_equal(
        history_reads.monthly_totals(
            history_df, SPEC, "team", "pay", dt.date(2010, 3, 1), dt.date(2024, 2, 1)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "name",
    [
        "scd2_change_log",
        "scd2_integrity_audit",
        "scd2_effective_history",
        "scd2_load_audit",
        "scd2_changed_rows",
    ],
)
def test_results_match_reference_sql_with_hot_keys(spark, data_dir, name):
    with settings(spark, {SLICE_ROWS_SETTING: "1"}):
        assert_matches_sql(
            getattr(history, name)(spark, data_dir),
            data_dir,
            getattr(history_sql, name.upper()),
        )
