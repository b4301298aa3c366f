"""Discover each feed's business key across all its CSV files, so a few atypical files cannot distort the result.

All feeds are searched together, smallest column combinations first. Rows are pre-aggregated per file, and only one
result per feed and combination is collected to the driver.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    element_at,
    every,
    explode,
    forall,
    posexplode,
    struct,
    transform,
)

from quayload.operators.keys import CANDIDATES_PER_PASS
from quayload.operators.skew import join_adaptive
from quayload.session import materialize

Positions = tuple[int, ...]

# Minimum percentage of non-empty files in which a key must be valid.
MIN_PERCENT_OF_FILES = 80


def most_common_layouts(headers_df: DataFrame) -> DataFrame:
    """Return the most common ``width`` per ``table_name`` (smallest on ties) and its earliest ``header``."""
    earliest_header = F.min(struct("last_modified", "file_id", "header"))[
        "header"
    ].alias("header")
    layouts_df = headers_df.groupBy("table_name", "width").agg(
        count("*").alias("files"), earliest_header
    )
    most_common = F.min(struct(-col("files"), "width", "header")).alias("layout")
    return (
        layouts_df.groupBy("table_name")
        .agg(most_common)
        .select("table_name", "layout.width", "layout.header")
    )


def discover_keys(
    df: DataFrame, widths: Mapping[str, int], min_percent: int = MIN_PERCENT_OF_FILES
) -> dict[str, Positions]:
    """Return the 1-based column positions of each feed's smallest key that is valid in ``min_percent`` of its files.

    ``df`` has ``table_name``, ``file_id`` and each file's distinct ``fields``. A key must be non-null and unique.
    Ties are broken by column order, and feeds without a key are omitted.
    """
    keys: dict[str, Positions] = {}
    candidates = {
        feed: [(pos,) for pos in range(1, widths[feed] + 1)]
        for feed in _find_candidate_feeds(df, min_percent)
    }
    while candidates:
        non_null_candidates = defaultdict(set)
        for start in range(0, max(map(len, candidates.values())), CANDIDATES_PER_PASS):
            batch = {
                feed: combos[start:][:CANDIDATES_PER_PASS]
                for feed, combos in candidates.items()
                if feed not in keys
            }
            for feed, positions, is_key in sorted(
                _evaluate_candidates(df, batch, min_percent)
            ):
                non_null_candidates[feed].add(positions)
                if is_key:
                    keys.setdefault(feed, positions)
        candidates = {
            feed: supersets
            for feed, combos in non_null_candidates.items()
            if feed not in keys and (supersets := _generate_next_candidates(combos))
        }
    return keys


def _find_candidate_feeds(df: DataFrame, min_percent: int) -> list[str]:
    """Return the feeds that may have a key, to avoid testing every combination for the rest.

    A file cannot have a key if it has duplicates across all its non-null columns combined.
    """
    cells_df = df.select("file_id", posexplode("fields").alias("at", "value"))
    non_null_df = (
        cells_df.groupBy("file_id", "at")
        .agg(every(col("value").isNotNull()).alias("filled"))
        .filter("filled")
    )
    positions_df = materialize(
        non_null_df.groupBy("file_id").agg(
            collect_list(col("at") + 1).alias("positions")
        )
    )
    files_df = _check_key_per_file(join_adaptive(df, positions_df, ["file_id"], "left"))
    feeds_df = (
        files_df.groupBy("table_name")
        .agg(_meets_file_threshold("is_key", min_percent))
        .filter("is_key")
    )
    return [feed.table_name for feed in feeds_df.collect()]


def _evaluate_candidates(
    df: DataFrame, candidates: Mapping[str, Sequence[Positions]], min_percent: int
) -> list[tuple[str, Positions, bool]]:
    """Return ``(feed, positions, is_key)`` for each candidate that is non-null in at least ``min_percent`` of files."""
    if not (
        candidates := {feed: combos for feed, combos in candidates.items() if combos}
    ):
        return []
    candidate_table = pa.table(
        {"table_name": list(candidates), "positions": list(candidates.values())}
    )
    joined_df = join_adaptive(
        df, df.sparkSession.createDataFrame(candidate_table), ["table_name"]
    )
    results_df = (
        _check_key_per_file(joined_df.withColumn("positions", explode("positions")))
        .groupBy("table_name", "positions")
        .agg(
            _meets_file_threshold("is_filled", min_percent),
            _meets_file_threshold("is_key", min_percent),
        )
        .filter("is_filled")
    )
    return [
        (row.table_name, tuple(row.positions), row.is_key)
        for row in results_df.collect()
    ]


def _check_key_per_file(df: DataFrame) -> DataFrame:
    key_values = transform(
        "positions", lambda pos: element_at("fields", pos.cast("int"))
    ).alias("values")
    has_no_nulls = every(forall("values", lambda value: value.isNotNull()))
    group_cols = ["table_name", "file_id", "positions"]
    grouped_counts = df.groupBy(*group_cols, key_values).count().groupBy(*group_cols)
    return grouped_counts.agg(
        has_no_nulls.alias("is_filled"),
        (has_no_nulls & (F.max("count") == 1)).alias("is_key"),
    )


def _meets_file_threshold(flag_col: str, min_percent: int) -> Column:
    return (100 * count_if(flag_col) >= min_percent * count("*")).alias(flag_col)


def _generate_next_candidates(candidates: Collection[Positions]) -> list[Positions]:
    """Return the sorted combinations one column larger whose immediate subsets are all in ``candidates``."""
    positions = sorted({pos for combo in candidates for pos in combo})
    supersets = (
        (*combo, pos)
        for combo in sorted(candidates)
        for pos in positions
        if pos > combo[-1]
    )
    return [
        combo
        for combo in supersets
        if all(
            subset in candidates
            for subset in itertools.combinations(combo, len(combo) - 1)
        )
    ]
