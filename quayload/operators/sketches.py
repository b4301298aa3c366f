"""Approximate profiling in a single pass, using bounded-size sketches per column instead of shuffling values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from quayload.functions.values import (
    NESTED_TYPES,
    column,
    to_comparable,
    finite_or_null,
)
from quayload.operators.profile import (
    QUARTILES,
    aggregate_each_column,
    presence,
    select_numeric,
)

# 2 ** 14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The rank error of a quartile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Minimum ratio of estimated distinct count to row count that justifies an exact candidate key check.
CANDIDATE_KEY_THRESHOLD = 0.9


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Compute each column's exact counts, ``distinct_estimate`` and ``maybe_key`` (a hint that needs an exact check)."""
    estimates = aggregate_each_column(
        df,
        lambda field: {
            **presence(field),
            "distinct_estimate": hll_sketch_estimate(_distinct_sketch(field)),
        },
    )
    is_nearly_unique = col("distinct_estimate") >= CANDIDATE_KEY_THRESHOLD * col(
        "row_count"
    )
    return estimates.withColumn(
        "maybe_key", (col("missing_count") == 0) & is_nearly_unique
    )


def estimate_quartiles(df: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles of each numeric column's finite values."""

    def build_aggregates(field: StructField) -> dict[str, Column]:
        finite_value = finite_or_null(column(field.name))
        quartiles = percentile_approx(
            finite_value, list(QUARTILES.values()), QUANTILE_ACCURACY
        )
        return {
            "value_count": count(finite_value),
            "min_value": F.min(finite_value),
            **{name: get(quartiles, index) for index, name in enumerate(QUARTILES)},
            "max_value": F.max(finite_value),
        }

    return aggregate_each_column(select_numeric(df), build_aggregates)


def sketch_deliveries(df: DataFrame, delivery_col: str) -> DataFrame:
    """Compute ``value_count`` and a mergeable HyperLogLog ``sketch`` for each delivery and column."""
    return aggregate_each_column(
        df,
        lambda field: {
            "value_count": count(to_comparable(field)),
            "sketch": _distinct_sketch(field),
        },
        [delivery_col],
    )


def estimate_cumulative_distinct(sketches: DataFrame, delivery_col: str) -> DataFrame:
    """Estimate per-delivery and cumulative distinct counts using only the output of ``sketch_deliveries``.

    Partial sketches of the same delivery are merged first.
    """
    cumulative_window = Window.partitionBy("column_name").orderBy(delivery_col)
    aggregates = F.sum("value_count").alias("value_count"), hll_union_agg(
        "sketch"
    ).alias("sketch")
    deliveries = sketches.groupBy(delivery_col, "column_name").agg(*aggregates)
    return deliveries.select(
        delivery_col,
        "column_name",
        "value_count",
        hll_sketch_estimate("sketch").alias("delivery_estimate"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "running_estimate"
        ),
    )


def _distinct_sketch(field: StructField) -> Column:
    # Hash first so the sketch supports any data type and empty strings. Serialize nested values to JSON
    # because the hash would otherwise skip the nulls inside them.
    value = to_comparable(field)
    hashed = xxhash64(
        to_json(value) if isinstance(field.dataType, NESTED_TYPES) else value
    )
    return hll_sketch_agg(when(value.isNotNull(), hashed), HLL_LG_CONFIG_K)
