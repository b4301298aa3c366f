"""Skew-aware joins and ordered windows that keep tasks balanced when one key has a large fraction of the rows.

Hot keys are detected from a small, bounded sample. Sampling only affects how work is partitioned across tasks,
never the results. Without hot keys, the plans are a regular join and a regular window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    lag,
    lead,
    lit,
    octet_length,
    rand,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from quayload.functions.values import column, evaluate_once
from quayload.session import materialize

SLICE_ROWS_SETTING = "spark.quayload.skew.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
BROADCAST_BYTES_SETTING = "spark.quayload.skew.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Every broadcast in this module is either bounded by the sample's row count or size-checked first.
MAX_SAMPLED_ROWS = 50_000
MAX_MEASURED_ROWS = 500_000
MIN_SAMPLED_ROWS_OF_HOT_KEY = 4

SLICE = "_slice"


class _HotKeySample(NamedTuple):
    """Sampled rows of keys that span several slices (about one row per slice), and the sample's row count."""

    rows: DataFrame
    size: int


def _sample_hot_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    ties_merge: bool = False,
) -> _HotKeySample | None:
    spark = df.sparkSession
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    sampled = df.select(*map(column, [*keys, *order_by])).sample(
        fraction=1 / rows_per_slice, seed=1
    )
    hashed = sampled.withColumns(
        {"_key_hash": xxhash64(*map(column, keys)), "_place_hash": xxhash64("*")}
    )
    sample = hashed.orderBy(rand(seed=2)).limit(MAX_SAMPLED_ROWS).toArrow()

    key_hashes = sample["_key_hash"].to_pylist()
    row_hashes = sample["_place_hash"].to_pylist()
    # A (key, sort value) pair repeated in such a sparse sample implies many ties, which cause no skew once merged.
    tied_hashes = (
        {row_hash for row_hash, count in Counter(row_hashes).items() if count > 1}
        if ties_merge
        else set()
    )
    key_counts = Counter(
        key
        for key, row_hash in zip(key_hashes, row_hashes, strict=True)
        if row_hash not in tied_hashes
    )
    is_hot = [key_counts[key] >= MIN_SAMPLED_ROWS_OF_HOT_KEY for key in key_hashes]
    if not any(is_hot):
        return None
    return _HotKeySample(
        spark.createDataFrame(
            sample.filter(is_hot).select(sampled.columns), sampled.schema
        ),
        sum(is_hot),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Only the left key columns are kept, so avoid right and full joins."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have too many rows for one task."""

    keys: tuple[str, ...]
    values: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by scanning the key columns. Pass the cheapest DataFrame with the same key distribution."""
        sample = _sample_hot_rows(df, keys)
        return cls(tuple(keys), None if sample is None else sample.rows.distinct())

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all other rows. Requires at least one hot key."""
        hot_keys = broadcast(self.values)
        return join_null_safe(df, hot_keys, self.keys, "left_semi"), join_null_safe(
            df, hot_keys, self.keys, "left_anti"
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

        Hot keys use a broadcast join to avoid shuffling their rows. For the remaining keys, Spark chooses
        the join strategy based on the size of ``lookup_df``.
        """
        if self.values is None:
            return join_null_safe(df, lookup_df, self.keys, how)
        (hot_rows, other_rows), (hot_lookup, _) = self.split(df), self.split(lookup_df)
        hot_joined = join_null_safe(hot_rows, broadcast(hot_lookup), self.keys, how)
        return hot_joined.union(join_null_safe(other_rows, lookup_df, self.keys, how))


def join_skew_aware(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and join with ``HotKeys.join``. ``df`` should be cheap to scan twice."""
    return HotKeys.find(df, keys).join(df, lookup_df, how)


def json_size(*columns: str) -> Column:
    """Estimate the broadcast size of a row, or of the given ``columns``, as its JSON length in bytes."""
    return octet_length(to_json(struct(*columns or "*")))


def fits_broadcast(df: DataFrame, size: int | None = None) -> bool:
    """Return whether the total ``json_size`` of ``df`` is within the broadcast threshold.

    If ``size`` is not given, it is measured. Reaching ``MAX_MEASURED_ROWS`` stops the scan and counts as too large.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if size is not None:
        return size <= max_bytes
    row_sizes = df.select(json_size()).take(MAX_MEASURED_ROWS)
    return (
        len(row_sizes) < MAX_MEASURED_ROWS
        and sum(size for (size,) in row_sizes) <= max_bytes
    )


def join_adaptive(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Broadcast a small ``lookup_df`` to avoid a shuffle, else use ``join_skew_aware``. It should be cheap to measure."""
    if fits_broadcast(lookup_df, size):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    return join_skew_aware(df, lookup_df, keys, how)


@dataclass(frozen=True)
class SkewAwareWindow:
    """Ordered window functions per key that avoid shuffling a hot key into a single task.

    Each hot key is range-partitioned into slices at sampled boundaries. Windows run within each slice, and cross-slice
    values come from a summary table with one row per slice. Call ``slice`` first, and drop ``SLICE`` at the end.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ties_merge: bool = False,
    ) -> SkewAwareWindow:
        """Scan the key and sort columns for slice boundaries. Pass the cheapest DataFrame with the same distribution.

        Set ``ties_merge`` if tied rows are merged before windowing, so keys with few distinct sort values are not hot.
        """
        sample = _sample_hot_rows(df, keys, order_by, ties_merge)
        if sample is None:
            return cls(tuple(keys), tuple(order_by))
        boundaries = sample.rows.groupBy(*keys).agg(
            sort_array(collect_set(struct(*order_by))).alias("_cuts")
        )
        return cls(tuple(keys), tuple(order_by), boundaries, sample.size)

    @property
    def is_sliced(self) -> bool:
        """Whether any key is hot."""
        return self.cuts is not None

    @property
    def parts(self) -> tuple[str, ...]:
        """The window partition columns, chosen so that each partition fits in one task."""
        return (*self.keys, SLICE) if self.is_sliced else self.keys

    def locate(
        self, df: DataFrame, name: str, sort_values: Sequence[Column]
    ) -> DataFrame:
        """Add the index of the slice containing ``sort_values``, found by binary search. Null for non-hot keys."""
        sort_key = struct(
            *[
                value.alias(col_name)
                for value, col_name in zip(sort_values, self.order, strict=True)
            ]
        )
        indexed = join_null_safe(df, broadcast(self.cuts), self.keys, "left")
        indexed = indexed.withColumns(
            {"_point": sort_key, name: when(col("_cuts").isNotNull(), 0)}
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_index = col(name) + (1 << bit)
            reaches_boundary = get("_cuts", candidate_index - 1) <= col("_point")
            indexed = indexed.withColumn(
                name, when(reaches_boundary, candidate_index).otherwise(col(name))
            )
        return indexed.drop("_cuts", "_point").withColumn(
            name, evaluate_once(col(name))
        )

    def slice(self, df: DataFrame, is_materialized: bool = False) -> DataFrame:
        """If any key is hot, add ``SLICE`` and materialize as needed, since the window methods rescan their input."""
        if not self.is_sliced:
            return df
        sliced = self.locate(df, SLICE, [col(col_name) for col_name in self.order])
        return sliced if is_materialized else materialize(sliced)

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the key's previous row (lag). Sort values must be unique within each key."""
        return self._with_neighbour(df, name, value, lag, F.max)

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the key's next row (lead). Sort values must be unique within each key."""
        return self._with_neighbour(df, name, value, lead, F.min)

    def with_sums(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        only_where: Column | None = None,
    ) -> DataFrame:
        """Add ``<name>_so_far``, the running sum up to and including the row, and ``<name>_total`` for each value.

        ``only_where`` selects which slices to compute, using those sums at the slice's end and ``<name>_before``, the
        sum at its start. Rows in other slices are not shuffled, and all get the running sum at the slice's end.
        """
        unbounded_start = Window.unboundedPreceding
        unbounded_end = Window.unboundedFollowing

        def build_sums(
            window: WindowSpec, exprs: Mapping[str, Column], **frame_ends: int
        ) -> dict[str, Column]:
            return {
                f"{name}_{suffix}": F.sum(expr).over(
                    window.rowsBetween(unbounded_start, end)
                )
                for name, expr in exprs.items()
                for suffix, end in frame_ends.items()
            }

        row_sums = build_sums(self._within_slice, values, so_far=0, total=unbounded_end)
        if not self.is_sliced:
            return df.withColumns(row_sums)

        slice_totals = self._per_slice(
            df, *[F.sum(value).alias(name) for name, value in values.items()]
        )
        cross_slice_sums = build_sums(
            self._across_slices,
            {name: col(name) for name in values},
            before=-1,
            so_far=0,
            total=unbounded_end,
        )
        offset_cols = [f"{name}_before" for name in values]
        slice_totals = broadcast(
            materialize(slice_totals.withColumns(cross_slice_sums).drop(*values))
        )
        joined = join_null_safe(df, slice_totals, self.parts, "left").fillna(
            0, offset_cols
        )
        for name in values:
            row_sums[f"{name}_so_far"] += col(f"{name}_before")
            row_sums[f"{name}_total"] = coalesce(
                f"{name}_total", row_sums[f"{name}_total"]
            )
        needs_window = col(SLICE).isNull() | (
            lit(True) if only_where is None else only_where
        )
        return (
            joined.filter(needs_window)
            .withColumns(row_sums)
            .union(joined.filter(~needs_window))
            .drop(*offset_cols)
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.parts).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _per_slice(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        return df.filter(col(SLICE).isNotNull()).groupBy(*self.parts).agg(*aggregates)

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        offset_fn: Callable[[Column], Column],
        boundary_agg: Callable[[Column], Column],
    ) -> DataFrame:
        if not self.is_sliced:
            return df.withColumn(name, offset_fn(value).over(self._within_slice))
        sortable_value = struct(*self.order, value.alias("_value"))
        boundary_values = self._per_slice(
            df, boundary_agg(sortable_value).alias("_edge")
        )
        boundary_values = boundary_values.withColumn(
            "_edge", offset_fn(col("_edge")).over(self._across_slices)
        )
        shifted = df.withColumn(
            name, offset_fn(sortable_value).over(self._within_slice)
        )
        joined = join_null_safe(shifted, broadcast(boundary_values), self.parts, "left")
        return joined.withColumn(name, coalesce(name, "_edge")["_value"]).drop("_edge")
