"""Tests that exact profiles match pandas and approximate profiles stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from quayload.operators import profile, sketches
from quayload.queries import profiles, profiles_sql
from tests.helpers import assert_rows_equal, connect_duckdb


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (
        exact > 0 or estimate == 0
    )


def test_profile_matches_pandas(spark, every_plan):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "few.values": rng.integers(0, 4, 402),
            "wide": rng.normal(0, 1e6, 402),
            "far from zero": 1e12 + rng.integers(0, 100, 402),
            "gaps": np.where(rng.random(402) < 0.4, np.nan, rng.random(402)),
            "one": [2.5] + [np.nan] * 401,
        }
    )
    for row in profile.profile(spark.createDataFrame(pdf)).collect():
        values = pdf[row.column_name]
        assert (row.row_count, row.column_count, row.distinct_count) == (
            *pdf.shape,
            values.nunique(),
        )
        assert row.missing_share == round(values.isnull().mean(), 3)
        summary = np.array(
            [row[name] for name in ("numeric_count", *profile.NUMERIC_SUMMARY)],
            dtype=float,
        )
        np.testing.assert_allclose(summary, values.describe(), rtol=1e-9)


def test_constant_column_of_large_values_has_zero_stddev(spark):
    stats = profile.profile(
        spark.range(1001).select(lit(2.1916452e20 + 32768).alias("serial"))
    ).first()
    assert (stats.mean_value, stats.std_value) == (stats.min_value, 0.0)


def test_profile_of_empty_table_includes_all_columns(spark):
    profile_df = profile.profile(spark.createDataFrame([], "n int, s string"))
    assert_rows_equal(
        profile_df.select(
            "column_name",
            "row_count",
            "missing_share",
            "distinct_count",
            "numeric_count",
            "q2",
        ),
        [("n", 0, None, 0, 0, None), ("s", 0, None, 0, None, None)],
    )


def test_distinct_counts_preserve_data_types(spark):
    df = spark.sql(
        "VALUES (9007199254740992, map('a', 1, 'b', 2), array(null, 1)),"
        " (9007199254740993, map('b', 2, 'a', 1), array(1, null))"
    )
    expected = [("col1", 2), ("col2", 1), ("col3", 2)]
    assert_rows_equal(
        profile.summarize_value_counts(profile.compute_value_counts(df)).select(
            "column_name", "distinct_count"
        ),
        expected,
    )
    assert_rows_equal(
        sketches.estimate_distinct(df).select("column_name", "distinct_estimate"),
        expected,
    )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact = dict(connection.sql(profiles_sql.PROFILE_DISTINCT).fetchall())
        expected_counts = {
            name: (total, missing)
            for name, total, missing, _ in connection.sql(
                profiles_sql.PROFILE_MISSING
            ).fetchall()
        }
    estimates = profiles.approx_profile_distinct(spark, data_dir).collect()
    assert {
        row.column_name: (row.row_count, row.missing_count) for row in estimates
    } == expected_counts
    for row in estimates:
        assert is_near(row.distinct_estimate, exact[row.column_name])
        assert row.maybe_key == (
            row.missing_count == 0 and row.distinct_estimate >= 0.9 * row.row_count
        )


def test_quartile_estimates_are_within_one_percent_rank_error(spark, data_dir):
    estimates = profiles.approx_profile_quartiles(spark, data_dir).collect()
    assert len(estimates) == 8
    pdf = pd.read_parquet(f"{data_dir}/payslips.parquet")
    for row in estimates:
        values = pdf[row.column_name].astype(float).to_numpy()
        values = values[np.isfinite(values)]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in profile.QUARTILES.items():
            assert (values <= row[name]).sum() >= (probability - 0.01) * len(values) - 1
            assert (values < row[name]).sum() <= (probability + 0.01) * len(values) + 1


def test_cumulative_distinct_estimates_are_within_five_percent(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact = {
            row[:3]: row[3:]
            for row in connection.sql(
                profiles_sql.EXACT_DISTINCT_ACROSS_DELIVERIES
            ).fetchall()
        }
    estimates = {
        row[:3]: row[3:]
        for row in profiles.approx_distinct_across_deliveries(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(all(map(is_near, estimates[key], exact[key])) for key in exact)
