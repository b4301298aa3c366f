"""End-to-end tests that load files from disk. All data is synthetic, including the deliberately corrupted files."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from itertools import groupby

import pyarrow as pa

from quayload.operators.quality import Rule
from quayload.plans.delivery import Delivery, load_delivery
from quayload.sources.tables import read_table
from tests.helpers import assert_rows_equal

JANUARY, FEBRUARY, MARCH = (dt.datetime(2024, month, 1) for month in (1, 2, 3))


def test_load_without_key_inserts_only_new_rows(warehouse, land):
    load_delivery(
        warehouse,
        Delivery("pairs", land("a.csv", b"a,b\n1,\n1,2\n3,2\n"), "csv"),
        str(JANUARY),
    )
    table, _ = load_delivery(
        warehouse,
        Delivery("pairs", land("b.csv", b"a,b\n1,\n3,\n"), "csv"),
        str(FEBRUARY),
    )
    assert table.keys == ()
    current_df = (
        warehouse.history("pairs").filter("is_current").select("a", "b", "valid_from")
    )
    assert_rows_equal(
        current_df,
        [(1, None, JANUARY), (1, 2, JANUARY), (3, 2, JANUARY), (3, None, FEBRUARY)],
    )
