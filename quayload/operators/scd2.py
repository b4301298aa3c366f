"""Merge batches into a type 2 slowly changing dimension (SCD2).

A history table holds one row per version of each business key, valid in ``[valid_from, valid_to)``. Each batch is
deduplicated to the latest row per key. That row expires the key's current versions that differ in a tracked attribute,
and is inserted as current unless a matching current version remains. Keys absent from the batch are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    first,
    lit,
    struct,
    when,
)

from quayload.functions.literals import timestamp_literal
from quayload.functions.values import all_not_null
from quayload.operators.skew import (
    SLICE,
    HotKeys,
    SkewAwareWindow,
    fits_broadcast,
    join_null_safe,
    json_size,
)
from quayload.session import materialize_and_measure

END_OF_TIME = "9999-12-31 23:59:59"


@dataclass(frozen=True)
class HistoryColumns:
    """The names of the three SCD2 history columns, and the sentinel end timestamp for current versions."""

    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    is_current: str = "is_current"
    end_of_time: str = END_OF_TIME

    @property
    def names(self) -> tuple[str, str, str]:
        """The history column names in schema order."""
        return (self.valid_from, self.valid_to, self.is_current)

    def values(
        self, effective_at: Column, expired_at: Column | None = None
    ) -> dict[str, Column]:
        """Build a version's history column expressions. The version is current if ``expired_at`` is null or omitted."""
        if expired_at is None:
            expired_at = lit(None)
        return {
            self.valid_from: effective_at,
            self.valid_to: coalesce(expired_at, timestamp_literal(self.end_of_time)),
            self.is_current: expired_at.isNull(),
        }


DEFAULT_HISTORY = HistoryColumns()


@dataclass(frozen=True)
class HistorySpec:
    """SCD2 configuration for a table.

    A change in a ``tracked`` column creates a new version. Deduplication keeps the row with the greatest ``order_by``
    per key and batch. Ties go to the greatest tracked values (nulls lowest), so the result never depends on row order.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    history: HistoryColumns = DEFAULT_HISTORY

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("a history table needs a list of at least one key column")
        if isinstance(self.tracked, str) or not self.tracked:
            raise ValueError(
                f"a history table needs at least one attribute besides its key {list(self.keys)}"
            )

    @classmethod
    def for_columns(
        cls,
        columns: Sequence[str],
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        history: HistoryColumns = DEFAULT_HISTORY,
    ) -> HistorySpec:
        """Build a spec that tracks all ``columns`` except the key, ordering and history columns."""
        if unknown := [name for name in (*keys, *order_by) if name not in columns]:
            raise ValueError(f"no such columns: {unknown}")
        untracked = {*keys, *order_by, *history.names}
        return cls(
            tuple(keys),
            tuple(name for name in columns if name not in untracked),
            tuple(order_by),
            history,
        )

    @property
    def precedence(self) -> tuple[str, ...]:
        """The sort columns used for deduplication, in priority order."""
        return (*self.order_by, *self.tracked)

    @property
    def has_key(self) -> Column:
        """Whether all key columns are non-null."""
        return all_not_null(self.keys)

    @property
    def attributes(self) -> Column:
        """The tracked columns as one struct. Struct comparison is field by field and null-safe."""
        return struct(*self.tracked)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``precedence`` per key (nulls lowest), breaking ties on the remaining columns.

    Uses an aggregate rather than a ranking window, so a hot key is reduced to one row per task before the shuffle.
    """
    sort_cols = [
        name for name in dict.fromkeys([*precedence, *df.columns]) if name not in keys
    ]
    counts = {count_as: count("*").alias(count_as)} if count_as else {}
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*sort_cols)).alias("_latest"), *counts.values()
    )
    return grouped.select(*keys, "_latest.*", *counts).select(*df.columns, *counts)


def deduplicate_batch(
    staged: DataFrame, spec: HistorySpec, count_as: str | None = None
) -> DataFrame:
    """Return the latest row per key in a batch, dropping rows with a null in any key column."""
    return get_latest_per_key(
        staged.filter(spec.has_key), spec.keys, spec.precedence, count_as
    )


def add_history_columns(
    target: DataFrame, as_of: Column, history: HistoryColumns = DEFAULT_HISTORY
) -> DataFrame:
    """Add any missing history columns. Rows are current from ``as_of`` unless an existing column marks them expired."""
    values = history.values(as_of)
    if history.valid_to in target.columns:
        values[history.is_current] = col(history.valid_to) >= timestamp_literal(
            history.end_of_time
        )
    elif history.is_current in target.columns:
        values[history.valid_to] = when(
            col(history.is_current), values[history.valid_to]
        ).otherwise(as_of)
    missing = {
        name: value for name, value in values.items() if name not in target.columns
    }
    return target.withColumns(missing) if missing else target


def current_rows(
    target: DataFrame, history: HistoryColumns = DEFAULT_HISTORY
) -> DataFrame:
    """Return the versions that are flagged as current."""
    return target.filter(col(history.is_current))


def expire(
    target: DataFrame, staged: DataFrame, spec: HistorySpec, as_of: Column
) -> DataFrame:
    """Return the target after expiring the versions that the batch changes (the first step of ``upsert``)."""
    return (
        _merge(target, _get_batch_changes(staged, spec, as_of), spec)
        .filter("NOT _is_new")
        .drop("_is_new")
    )


def insert(
    target: DataFrame, staged: DataFrame, spec: HistorySpec, as_of: Column
) -> DataFrame:
    """Return the target with the batch's new versions appended (the second step of ``upsert``)."""
    merged = _merge(target, _get_batch_changes(staged, spec, as_of), spec)
    return target.union(merged.filter("_is_new").drop("_is_new"))


def upsert(
    target: DataFrame,
    staged: DataFrame,
    spec: HistorySpec,
    as_of: Column,
    only_changed: bool = False,
) -> DataFrame:
    """Return the target after merging one batch at ``as_of``. The merge is idempotent.

    With ``only_changed``, keys with no inserted or expired version are omitted.
    """
    target = add_history_columns(target, as_of, spec.history)
    return _merge(
        target, _get_batch_changes(staged, spec, as_of), spec, only_changed
    ).drop("_is_new")


def upsert_loads(
    target: DataFrame,
    staged: DataFrame,
    spec: HistorySpec,
    load_order: Sequence[str],
    as_of: Column,
    only_changed: bool = False,
) -> DataFrame:
    """Return the target after applying multiple batches in order, using a single merge.

    The ``load_order`` columns of ``staged`` identify and order its batches; ``as_of`` is an expression over
    those columns that gives each batch's load time.
    """
    return _merge(
        target, detect_changes(staged, spec, load_order, as_of), spec, only_changed
    ).drop("_is_new")


def build_initial_versions(
    staged: DataFrame, spec: HistorySpec, as_of: Column
) -> DataFrame:
    """Build the initial versions from one batch. Equivalent to ``upsert`` into an empty target."""
    return deduplicate_batch(staged, spec).withColumns(spec.history.values(as_of))


def build_history(
    staged: DataFrame, spec: HistorySpec, load_order: Sequence[str], as_of: Column
) -> DataFrame:
    """Build the full history, like ``upsert_loads`` into an empty target. Drops the ``load_order`` columns."""
    changes = detect_changes(staged, spec, load_order, as_of)
    data_cols = [
        name
        for name in staged.columns
        if name not in (*load_order, *spec.history.names)
    ]
    return _changes_to_versions(changes, spec).select(*data_cols, *spec.history.names)


def get_new_keyless_rows(
    target: DataFrame,
    staged: DataFrame,
    as_of: Column,
    history: HistoryColumns = DEFAULT_HISTORY,
) -> DataFrame:
    """Return the distinct staged rows not yet current in a keyless table, each valid from its earliest ``as_of``."""
    columns = [name for name in target.columns if name not in history.names]
    first_seen = staged.groupBy(*columns).agg(F.min(as_of).alias("_from"))
    new_rows = join_null_safe(
        first_seen,
        current_rows(target, history).select(*columns).distinct(),
        columns,
        "left_anti",
    )
    return new_rows.withColumns(history.values(col("_from"))).select(*target.columns)


def detect_changes(
    df: DataFrame, spec: HistorySpec, order_by: Sequence[str], effective_at: Column
) -> DataFrame:
    """Deduplicate by key and ``order_by``, then drop rows whose tracked attributes match the key's previous row.

    Adds ``_is_first``, ``_from`` (``effective_at``) and ``_until`` (the start of the key's next change, or null).

    Non-hot keys are shuffled and sorted once. Only hot keys are pre-aggregated and sliced.
    """
    keyed = df.filter(spec.has_key)
    key_window = SkewAwareWindow(spec.keys, tuple(order_by))
    if (hot_keys := HotKeys.find(keyed, spec.keys)).values is None:
        return _detect_timeline_changes(
            key_window, keyed.repartition(*spec.keys), spec, effective_at
        )
    hot_rows, other_rows = hot_keys.split(keyed)
    sliced_window = SkewAwareWindow.measure(
        hot_rows, spec.keys, order_by, ties_merge=True
    )
    changes = _detect_timeline_changes(
        key_window, other_rows.repartition(*spec.keys), spec, effective_at
    )
    return changes.unionByName(
        _detect_timeline_changes(sliced_window, hot_rows, spec, effective_at)
    )


def _detect_timeline_changes(
    window: SkewAwareWindow, df: DataFrame, spec: HistorySpec, effective_at: Column
) -> DataFrame:
    deduped = window.slice(
        get_latest_per_key(df, [*spec.keys, *window.order], spec.precedence)
    )
    changes = (
        window.with_previous(deduped, "_before", spec.attributes)
        .filter(~col("_before").eqNullSafe(spec.attributes))
        .withColumns({"_is_first": col("_before").isNull(), "_from": effective_at})
    )
    return window.with_next(changes, "_until", col("_from")).drop("_before", SLICE)


def _get_batch_changes(
    staged: DataFrame, spec: HistorySpec, as_of: Column
) -> DataFrame:
    change_metadata = {
        "_is_first": lit(True),
        "_from": as_of,
        "_until": lit(None).cast("timestamp_ntz"),
    }
    return deduplicate_batch(staged, spec).withColumns(change_metadata)


def _changes_to_versions(changes: DataFrame, spec: HistorySpec) -> DataFrame:
    return changes.withColumns(spec.history.values(col("_from"), col("_until")))


def _merge(
    target: DataFrame, changes: DataFrame, spec: HistorySpec, only_changed: bool = False
) -> DataFrame:
    """Apply the changes to the target, flagging inserted versions with ``_is_new``.

    Only each key's first change is matched against the target. A current version that differs expires at that change.
    One that matches is kept in place of the change and expires at the second change. Current versions are shuffled
    once, or not at all if the first changes are small enough to broadcast.
    """
    history = spec.history
    is_first = col("_is_first")
    can_expire = col(history.is_current).eqNullSafe(True) & spec.has_key
    current = target.filter(can_expire).withColumns(
        {"_is_new": lit(False), "_is_first": lit(False)}
    )
    first_change = when(
        is_first, struct(spec.attributes.alias("attributes"), "_from", "_until")
    ).alias("_first")
    first_changes_size = F.sum(
        when(is_first, json_size(*spec.keys, *spec.tracked, "_from", "_until"))
    )
    changes, (size,) = materialize_and_measure(changes, first_changes_size)
    versions = _changes_to_versions(changes, spec).select(
        *target.columns, lit(True).alias("_is_new"), is_first, first_change
    )

    if fits_broadcast(changes, size or 0):
        merged = _match_changes_broadcast(current, versions, spec)
    else:
        merged = _match_changes_skewed(current, versions.filter(is_first), spec)
        merged = merged.unionByName(
            versions.filter(~is_first), allowMissingColumns=True
        )

    expired_at = _expiry_time(spec)
    expiry_updates = {
        history.valid_to: coalesce(expired_at, history.valid_to),
        history.is_current: col(history.is_current) & expired_at.isNull(),
    }
    merged = merged.filter(~(is_first & col("_is_held").eqNullSafe(True))).withColumns(
        expiry_updates
    )
    if only_changed:
        return merged.filter("_is_new OR _any_closes").select(
            *target.columns, "_is_new"
        )
    unchanged = target.filter(~can_expire).withColumn("_is_new", lit(False))
    return unchanged.union(merged.select(*unchanged.columns))


def _matches_first_change(spec: HistorySpec) -> Column:
    return ~col("_is_new") & col("_first.attributes").eqNullSafe(spec.attributes)


def _expiry_time(spec: HistorySpec) -> Column:
    return when(_matches_first_change(spec), col("_first._until")).when(
        ~col("_is_new"), col("_first._from")
    )


def _merge_flag_aggregates(spec: HistorySpec) -> dict[str, Column]:
    return {
        "_is_held": bool_or(_matches_first_change(spec)),
        "_any_closes": bool_or(_expiry_time(spec).isNotNull()),
    }


def _match_changes_broadcast(
    current: DataFrame, versions: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Join current versions to their key's ``_first`` change, append new versions, and add ``_merge_flag_aggregates``.

    The first changes must be small enough to broadcast. The flags cover a subset of their keys, so they fit as well.
    """
    keys = list(spec.keys)
    joined = current.join(
        broadcast(versions.filter("_is_first").select(*keys, "_first")), keys, "left"
    )
    aggregates = [
        value.alias(name) for name, value in _merge_flag_aggregates(spec).items()
    ]
    flags_by_key = (
        joined.filter(col("_first").isNotNull()).groupBy(*keys).agg(*aggregates)
    )
    return joined.unionByName(versions).join(broadcast(flags_by_key), keys, "left")


def _match_changes_skewed(
    current: DataFrame, versions: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Match changes by broadcast for hot keys and by shuffle otherwise. ``versions`` must have at most one row per key."""
    if (hot_keys := HotKeys.find(current, spec.keys)).values is None:
        return _match_changes_shuffle(current, versions, spec)
    (hot_current, other_current), (hot_versions, other_versions) = hot_keys.split(
        current
    ), hot_keys.split(versions)
    hot_matched = _match_changes_broadcast(hot_current, hot_versions, spec)
    return hot_matched.unionByName(
        _match_changes_shuffle(other_current, other_versions, spec)
    )


def _match_changes_shuffle(
    current: DataFrame, versions: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Window-based variant of ``_match_changes_broadcast`` for non-hot keys when changes are too large to broadcast."""
    key_window = Window.partitionBy(*spec.keys)
    return (
        current.unionByName(versions, allowMissingColumns=True)
        .withColumn("_first", first("_first", ignorenulls=True).over(key_window))
        .withColumns(
            {
                name: value.over(key_window)
                for name, value in _merge_flag_aggregates(spec).items()
            }
        )
    )
