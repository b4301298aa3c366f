"""Tests that hot keys are detected and split, and that results match a standard join or window."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, when, xxhash64

from quayload.operators.skew import (
    SLICE,
    SLICE_ROWS_SETTING,
    HotKeys,
    SkewAwareWindow,
    join_null_safe,
)
from tests.helpers import assert_rows_equal, settings


@pytest.fixture
def rows(spark):
    """Yield skewed rows: a third have key -1, a sixth have a null key, and other keys have at most two rows."""
    key = when(col("id") % 3 == 0, -1).when(col("id") % 6 != 1, floor(col("id") / 3))
    with settings(spark, {SLICE_ROWS_SETTING: "100"}):
        yield spark.range(12_000, numPartitions=4).select(
            key.alias("key"), xxhash64("id").alias("place"), "id"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_hot_key_join_matches_null_safe_join(spark, rows, how):
    hot_keys = HotKeys.find(rows, ["key"])
    assert_rows_equal(hot_keys.values, [(-1,), (None,)])
    lookup_df = spark.createDataFrame(
        [(None, "none"), (5, "five"), (10**6, "unused")], "key bigint, label string"
    )
    assert_rows_equal(
        hot_keys.join(rows, lookup_df, how),
        join_null_safe(rows, lookup_df, ["key"], how),
    )


def test_hot_key_slice_size_is_bounded(rows):
    skew_window = SkewAwareWindow.measure(rows, ["key"], ["place"])
    assert (
        skew_window.slice(rows)
        .groupBy(*skew_window.parts)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 800
    )


def test_sliced_window_matches_standard_window(rows):
    skew_window = SkewAwareWindow.measure(rows, ["key"], ["place"])
    sliced_df = skew_window.with_previous(
        skew_window.slice(rows), "before", col("id")
    ).filter("id % 50 < 2")
    sliced_df = skew_window.with_sums(
        skew_window.with_next(sliced_df, "after", col("id")), {"ids": col("id")}
    )

    key_window = Window.partitionBy("key").orderBy("place")
    expected_df = rows.withColumn("before", lag("id").over(key_window)).filter(
        "id % 50 < 2"
    )
    expected_df = expected_df.select(
        "*",
        lead("id").over(key_window),
        F.sum("id").over(key_window),
        F.sum("id").over(Window.partitionBy("key")),
    )
    assert_rows_equal(sliced_df.drop(SLICE), expected_df)


def test_uniform_keys_skip_skew_handling(rows):
    assert HotKeys.find(rows, ["id"]).values is None
    assert not SkewAwareWindow.measure(rows, ["id"], ["place"]).is_sliced


def test_hot_key_is_not_sliced_when_merging_ties_leaves_few_rows(rows):
    deliveries_df = rows.withColumn("delivery", col("id") % 5)
    assert SkewAwareWindow.measure(deliveries_df, ["key"], ["delivery"]).is_sliced
    assert not SkewAwareWindow.measure(
        deliveries_df, ["key"], ["delivery"], ties_merge=True
    ).is_sliced
    assert SkewAwareWindow.measure(
        deliveries_df, ["key"], ["place"], ties_merge=True
    ).is_sliced
