"""Point-in-time join of facts to the dimension version valid at each fact's timestamp.

A range join would compare every fact with every version of the same key. Instead, facts and versions are unioned into
one timeline per key, and each fact takes the latest preceding version. The timeline of a hot key is split into slices
that are processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    call_function,
    col,
    count_if,
    explode,
    flatten,
    inline,
    lead,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
)

from quayload.operators.scd2 import HistorySpec
from quayload.operators.skew import SLICE, SkewAwareWindow
from quayload.session import materialize

# The sort key is a timestamp and a tie-breaker. Versions have negative tie-breakers, so they sort before facts with the
# same timestamp. The tie-breaker's only other purpose is to let many rows with one timestamp be split across slices.
_SORT_KEY_COLUMNS = ("_at", "_tie")


def as_of_join(
    facts_df: DataFrame,
    history_df: DataFrame,
    spec: HistorySpec,
    at: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Left join each fact to the version valid at ``at``, adding that version's ``attributes`` and start time.

    Each fact appears exactly once. If overlapping versions match, the greatest by (start, ``attributes``) is used.
    """
    valid_from = spec.history.valid_from
    valid_to = spec.history.valid_to
    versions_df = history_df.filter(
        spec.has_key & (col(valid_from) < col(valid_to))
    ).select(
        *spec.keys,
        struct(
            col(valid_from).alias("_start"), *attributes, col(valid_to).alias("_end")
        ).alias("_version"),
    )
    is_joinable = spec.has_key & col(at).isNotNull()
    fact_events_df = facts_df.filter(is_joinable).select(
        *spec.keys,
        col(at).alias("_at"),
        spark_partition_id().alias("_tie"),
        struct("*").alias("_fact"),
    )

    sort_keys_df = fact_events_df.select(*spec.keys, *_SORT_KEY_COLUMNS)
    for boundary in ("_start", "_end"):
        sort_keys_df = sort_keys_df.union(
            versions_df.select(*spec.keys, *_boundary_sort_key(boundary))
        )
    skew_window = SkewAwareWindow.measure(sort_keys_df, spec.keys, _SORT_KEY_COLUMNS)
    if skew_window.is_sliced:
        versions_df = _versions_by_slice(versions_df.distinct(), skew_window)
        fact_events_df = skew_window.locate(
            fact_events_df, SLICE, [col(name) for name in _SORT_KEY_COLUMNS]
        )
    else:
        versions_df = versions_df.withColumn("_ends_here", lit(True))

    starts_df = versions_df.select(
        *skew_window.parts, col("_version._start").alias("_at"), "_version"
    )
    timeline_df = starts_df.union(
        _find_resumed_versions(versions_df, skew_window.parts)
    ).unionByName(fact_events_df, allowMissingColumns=True)
    is_fact = col("_tie").isNotNull()
    match = col("_match")
    window = Window.partitionBy(*skew_window.parts).orderBy("_at", is_fact, "_version")
    joined_df = (
        timeline_df.withColumn(
            "_match",
            F.last("_version", True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(is_fact)
        .withColumn("_match", when(match["_end"] > col("_at"), match))
        .select(
            "_fact.*",
            *[match[name].alias(name) for name in attributes],
            match["_start"].alias(valid_from),
        )
    )
    return joined_df.unionByName(
        facts_df.filter(~is_joinable), allowMissingColumns=True
    )


def _boundary_sort_key(boundary: str) -> list[Column]:
    return [col("_version")[boundary], -1 - pmod(F.hash("_version"), lit(1 << 30))]


def _versions_by_slice(
    versions_df: DataFrame, skew_window: SkewAwareWindow
) -> DataFrame:
    """Assign to each slice the versions that start or end in it, plus the greatest version that spans it."""
    first_slice = col("_first")
    last_slice = col("_last")
    block_index = col("_index")
    slice_ranges_df = skew_window.locate(
        versions_df, "_first", _boundary_sort_key("_start")
    )
    slice_ranges_df = materialize(
        skew_window.locate(slice_ranges_df, "_last", _boundary_sort_key("_end"))
    )
    endpoints_df = slice_ranges_df.withColumn(
        SLICE, explode(array_distinct(array(first_slice, last_slice)))
    )
    spanning_df = (
        slice_ranges_df.filter(last_slice > first_slice + 1)
        .groupBy(*skew_window.keys, first_slice, last_slice)
        .agg(F.max("_version").alias("_version"))
        .select(
            *skew_window.keys,
            "_version",
            inline(_blocks_covering_range(first_slice + 1, last_slice)),
        )
        .groupBy(*skew_window.keys, "_level", block_index)
        .agg(F.max("_version").alias("_version"))
        .withColumn(
            SLICE,
            explode(
                sequence(_block_start(block_index), _block_start(block_index + 1) - 1)
            ),
        )
        .groupBy(*skew_window.parts)
        .agg(F.max("_version"), lit(False))
    )
    ends_in_slice = last_slice.eqNullSafe(col(SLICE))
    return endpoints_df.select(
        *skew_window.parts, "_version", ends_in_slice.alias("_ends_here")
    ).union(spanning_df)


def _find_resumed_versions(
    versions_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return each timestamp at which an older version applies again because later ones have ended, with that version.

    Uses a segment tree, so the cost is ``O(n log n)`` regardless of how deeply versions nest. Resume points are
    numbered, and each version is assigned to the few aligned blocks of numbers it covers. Each point then takes the
    greatest version among the blocks containing it. A valid history has no resume points.
    """
    window = Window.partitionBy(*partition_cols)
    timestamp = col("_at")
    version = col("_version")
    point_no = col("_number")
    is_start = timestamp == version["_start"]
    latest_has_ended = (
        F.max(when(is_start, version)).over(window.orderBy(timestamp))["_end"]
        <= timestamp
    )
    boundaries_df = (
        versions_df.withColumn(
            "_outlasts",
            version["_end"] > lead(version["_end"]).over(window.orderBy(version)),
        )
        .withColumn("_is_nested", bool_or("_outlasts").over(window))
        .filter("_is_nested")
        .withColumn("_at", explode(array(version["_start"], version["_end"])))
        .withColumn("_resumes", ~is_start & col("_ends_here") & latest_has_ended)
        # Resume points are numbered in descending time order, so a version covers (end number, start number].
        .withColumn(
            "_number", count_if("_resumes").over(window.orderBy(timestamp.desc()))
        )
        .withColumn(
            "_end_number",
            F.min(point_no).over(Window.partitionBy(*partition_cols, version)),
        )
    )
    covered_blocks = _blocks_covering_range(col("_end_number") + 1, point_no + 1)
    blocks = when(col("_resumes"), _blocks_containing(point_no)).when(
        point_no > col("_end_number"), covered_blocks
    )
    return (
        boundaries_df.select(
            *partition_cols, timestamp, version, explode(blocks).alias("_block")
        )
        .withColumn(
            "_entry",
            F.max(when(is_start, version)).over(
                Window.partitionBy(*partition_cols, "_block")
            ),
        )
        .filter(~is_start & col("_entry").isNotNull())
        .groupBy(*partition_cols, timestamp)
        .agg(F.max("_entry").alias("_version"))
    )


def _block(level: Column, index: Column) -> Column:
    """Build the segment tree block covering the ``2 ** level`` numbers starting at ``index * 2 ** level``."""
    return struct(level.alias("_level"), index.alias("_index"))


def _block_start(index: Column) -> Column:
    return call_function("shiftleft", index, col("_level"))


def _block_index(number: Column, level: Column) -> Column:
    return call_function("shiftright", number, level)


def _levels_up_to(size: Column) -> Column:
    return sequence(lit(0), length(F.bin(size)) - 1)


def _blocks_covering_range(low: Column, high: Column) -> Column:
    """Return blocks that exactly cover the non-empty range ``[low, high)``, using at most two per level."""

    def get_boundary_blocks(level: Column) -> Column:
        first = _block_index(low - 1, level) + 1
        last = _block_index(high, level) - 1
        return F.filter(
            array_distinct(array(_block(level, first), _block(level, last))),
            lambda _: first <= last,
        )

    return flatten(transform(_levels_up_to(high - low), get_boundary_blocks))


def _blocks_containing(number: Column) -> Column:
    """Return the blocks containing a positive number, excluding those that contain 0, which no version covers."""
    return transform(
        _levels_up_to(number), lambda level: _block(level, _block_index(number, level))
    )
