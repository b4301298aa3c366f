"""Point-in-time and change queries over SCD2 history tables.

A version is valid during ``[valid_from, valid_to)``. If corrupt versions overlap, the one with the latest start takes
precedence, so a key is never counted twice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    month,
    sequence,
    struct,
    trunc,
    year,
)

from quayload.operators.scd2 import HistorySpec, get_latest_per_key
from quayload.operators.skew import SkewAwareWindow

_MONTHS_PER_MASK = 64


def snapshot_as_of(target_df: DataFrame, spec: HistorySpec, as_of: Column) -> DataFrame:
    """Return a point-in-time snapshot with one version per key."""
    start_col = spec.history.valid_from
    end_col = spec.history.valid_to
    active_df = target_df.filter(
        spec.has_key & (col(start_col) <= as_of) & (col(end_col) > as_of)
    )
    return get_latest_per_key(
        active_df.drop(end_col, spec.history.is_current),
        spec.keys,
        [start_col, *spec.precedence],
    )


def build_change_log(target_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per tracked attribute change between consecutive versions, with old and new values as strings."""
    start_col = spec.history.valid_from
    versions_df = target_df.filter(spec.has_key & col(start_col).isNotNull()).select(
        *spec.keys, start_col, *spec.tracked
    )
    window = SkewAwareWindow.measure(
        versions_df, spec.keys, [start_col], ties_merge=True
    )
    sliced_df = window.slice(
        get_latest_per_key(versions_df, [*spec.keys, start_col], spec.tracked)
    )
    previous = col("_before")
    attribute_diffs = [
        struct(
            lit(name).alias("attribute_name"),
            previous[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
            previous[name].eqNullSafe(col(name)).alias("_is_same"),
        )
        for name in spec.tracked
    ]
    return (
        window.with_previous(sliced_df, "_before", spec.attributes)
        .filter(previous.isNotNull())
        .select(
            *spec.keys,
            col(start_col).alias("changed_at"),
            inline(array(*attribute_diffs)),
        )
        .filter(~col("_is_same"))
        .drop("_is_same")
    )


def monthly_totals(
    target_df: DataFrame,
    spec: HistorySpec,
    group_col: str,
    measure_col: str,
    first_month: datetime.date,
    last_month: datetime.date,
) -> DataFrame:
    """Return ``key_count`` and the ``total`` of ``measure_col`` per ``group_col`` at the start of each month.

    The month range is inclusive. Each version's months are encoded as a bitmask and exploded only after aggregation.
    """
    start_col = spec.history.valid_from
    end_col = spec.history.valid_to
    month_count = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )

    def count_month_starts_before(timestamp: Column) -> Column:
        is_after_month_start = timestamp > trunc(timestamp.cast("date"), "month").cast(
            "timestamp_ntz"
        )
        months = (
            (year(timestamp) - first_month.year) * 12
            + month(timestamp)
            - first_month.month
            + is_after_month_start.cast("int")
        )
        return least(greatest(months, lit(0)), lit(month_count))

    low = col("_low")
    high = col("_high")
    offset = col("_offset")
    versions_df = (
        target_df.filter(spec.has_key & (col(start_col) < col(end_col)))
        .withColumns(
            {
                "_low": count_month_starts_before(col(start_col)),
                "_high": count_month_starts_before(col(end_col)),
            }
        )
        .filter(low < high)
        .withColumn(
            "_offset",
            explode(
                sequence(low - low % _MONTHS_PER_MASK, high - 1, lit(_MONTHS_PER_MASK))
            ),
        )
        .select(
            *spec.keys,
            offset,
            _bit_range_mask(low - offset, high - offset).alias("_months"),
            start_col,
            group_col,
            measure_col,
        )
    )

    # Only one version per mask can contribute. Deduplicating caps the window at 64 * 65 / 2 rows, even for hot keys.
    precedence = [start_col, group_col, measure_col]
    candidates_df = get_latest_per_key(
        versions_df, [*spec.keys, "_offset", "_months"], precedence
    )
    precedence_window = Window.partitionBy(*spec.keys, offset).orderBy(
        struct(*precedence).desc()
    )
    superseded_mask = coalesce(
        bit_or("_months").over(
            precedence_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )
    return (
        candidates_df.withColumn(
            "_months", col("_months").bitwiseAND(bitwise_not(superseded_mask))
        )
        .groupBy(group_col, offset, "_months")
        .agg(count("*").alias("key_count"), F.sum(measure_col).alias("total"))
        .withColumn("_bit", explode(sequence(lit(0), lit(_MONTHS_PER_MASK - 1))))
        .filter(bit_get("_months", "_bit") == 1)
        .groupBy(
            add_months(lit(first_month.replace(day=1)), offset + col("_bit")).alias(
                "month_start"
            ),
            group_col,
        )
        .agg(F.sum("key_count").alias("key_count"), F.sum("total").alias("total"))
    )


def _bit_range_mask(low: Column, high: Column) -> Column:
    """Return a 64-bit mask with bits ``[low, high)`` set. The range must overlap ``[0, 64)``."""
    all_ones = lit(-1).cast("bigint")
    from_low = call_function("shiftleft", all_ones, greatest(low, lit(0)))
    below_high = call_function(
        "shiftrightunsigned", all_ones, greatest(_MONTHS_PER_MASK - high, lit(0))
    )
    return from_low.bitwiseAND(below_high)
