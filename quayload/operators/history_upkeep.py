"""Audit and repair SCD2 history tables corrupted by partial loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from quayload.functions.literals import timestamp_literal
from quayload.functions.values import all_not_null
from quayload.operators.scd2 import (
    DEFAULT_HISTORY,
    HistoryColumns,
    HistorySpec,
    build_history,
    detect_changes,
)
from quayload.operators.skew import SkewAwareWindow


def summarize_load(
    target_df: DataFrame, as_of: Column, history: HistoryColumns = DEFAULT_HISTORY
) -> DataFrame:
    """Return one row counting all versions, current versions, and those opened and closed by the load at ``as_of``."""
    return target_df.agg(
        F.count("*").alias("target_rows"),
        count_if(history.is_current).alias("current_rows"),
        count_if(col(history.valid_from) == as_of).alias("opened_rows"),
        count_if(col(history.valid_to) == as_of).alias("closed_rows"),
    )


def audit_integrity(target_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the keys that lack a contiguous history with exactly one current row, with counts per violation type.

    Rows with a null history column are counted as ``undated_rows`` and excluded from the other counts.
    """
    history = spec.history
    has_history_values = all_not_null(history.names)
    versions_df = target_df.select(
        *spec.keys,
        when(has_history_values, col(history.valid_from)).alias("_start"),
        when(has_history_values, col(history.valid_to)).alias("_end"),
        when(has_history_values, col(history.is_current)).alias("_flag"),
    )
    start = col("_start")
    end = col("_end")
    copy_count = col("_copies")
    current_count = col("_flagged")
    window = SkewAwareWindow.measure(
        versions_df, spec.keys, ["_start", "_end"], ties_merge=True
    )
    intervals_df = versions_df.groupBy(*spec.keys, start, end).agg(
        F.count("*").alias("_copies"), count_if("_flag").alias("_flagged")
    )
    lagged_df = window.with_previous(window.slice(intervals_df), "_end_before", end)

    def sum_when(*cases: tuple[Column, Column]) -> Column:
        return F.sum(
            sum(when(condition, count).otherwise(0) for condition, count in cases)
        )

    # Compare an interval's first occurrence with the previous interval, and each duplicate with the interval itself.
    previous_end, one = col("_end_before"), lit(1)
    is_open = end == timestamp_literal(history.end_of_time)
    violation_counts = {
        "undated_rows": sum_when((start.isNull(), copy_count)),
        "flag_conflicts": sum_when(
            (is_open, copy_count - current_count), (~is_open, current_count)
        ),
        "empty_intervals": sum_when((end <= start, copy_count)),
        "gap_count": sum_when(
            (start > previous_end, one), (start > end, copy_count - 1)
        ),
        "overlap_count": sum_when(
            (start < previous_end, one), (start < end, copy_count - 1)
        ),
    }
    audit_df = lagged_df.groupBy(*spec.keys).agg(
        F.sum(current_count).alias("current_rows"),
        *[count.alias(name) for name, count in violation_counts.items()],
    )
    return audit_df.filter(
        ~spec.has_key | (col("current_rows") != 1) | (greatest(*violation_counts) > 0)
    )


def repair_history(
    target_df: DataFrame, spec: HistorySpec
) -> tuple[DataFrame, DataFrame]:
    """Rebuild each key's history from ``valid_from``. Return the repaired table and the rejected rows.

    Loads never delete a key, so ``valid_to`` and ``is_current`` can be fully derived from ``valid_from``.
    """
    start_col = spec.history.valid_from
    is_repairable = spec.has_key & col(start_col).isNotNull()
    versions_df = target_df.filter(is_repairable).drop(
        spec.history.valid_to, spec.history.is_current
    )
    return build_history(
        versions_df, spec, [start_col], col(start_col)
    ), target_df.filter(~is_repairable)


def build_effective_history(
    deliveries_df: DataFrame, spec: HistorySpec, effective: str, delivery: str
) -> DataFrame:
    """Build history by effective date instead of load time, so late-arriving rows are ordered correctly.

    The latest ``delivery`` is kept per key and date. ``effective_to`` is exclusive, and null for the last version.
    """
    dated_df = deliveries_df.filter(col(effective).isNotNull()).select(
        *spec.keys, *spec.tracked, effective, delivery
    )
    changes_df = detect_changes(
        dated_df, replace(spec, order_by=(delivery,)), [effective], col(effective)
    )
    return changes_df.select(
        *spec.keys,
        *spec.tracked,
        col("_from").alias("effective_from"),
        col("_until").alias("effective_to"),
    )
