"""Reprocess history to merge late-arriving rows in load order or to roll back deliveries.

Both operations rewind the affected keys to just before the earliest delivery involved, then replay their archived rows
from that point. Other keys and earlier history are unchanged. Versions that did not come from an archived delivery are
replayed as is, which preserves history from external writers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when, xxhash64

from quayload.definitions import LOAD_ID, LOADED_AT, RECORD_NO, TableDefinition
from quayload.functions.literals import timestamp_literal
from quayload.operators import scd2, screening
from quayload.operators.scd2 import HistorySpec
from quayload.operators.screening import Tolerance, is_sound
from quayload.operators.skew import join_adaptive
from quayload.plans import loading
from quayload.session import create_empty_df, materialize
from quayload.sources.stored import HistoryTable
from quayload.sources.warehouse import Warehouse

# Names of the target table's logs for rolled-back loads and the versions removed with them.
WITHDRAWN = "withdrawn"
REMOVED_VERSIONS = "removed_versions"


def convert_typed(
    archived_dfs: Sequence[DataFrame], definition: TableDefinition
) -> DataFrame:
    """Convert and union archived Parquet batches, whose schemas may differ. Missing keys are tolerated."""
    batches = [screening.as_batch(df, "parquet") for df in archived_dfs]
    converted_dfs = [
        screening.convert(
            batch, definition.columns, definition.keys, Tolerance.MISSING_KEYS
        )
        for batch in batches
    ]
    return reduce(DataFrame.unionByName, converted_dfs)


def get_rolled_back_load_times(target: HistoryTable) -> DataFrame:
    """Return the distinct ``loaded_at`` values of rolled-back deliveries."""
    rollback_log = target.read_log(WITHDRAWN)
    return (
        create_empty_df(target.spark, "loaded_at timestamp_ntz")
        if rollback_log is None
        else rollback_log.select("loaded_at").distinct()
    )


def load_late_arrivals(
    warehouse: Warehouse,
    definition: TableDefinition,
    loads: DataFrame,
    records: DataFrame,
) -> None:
    """Merge archived loads like ``loading.load``, allowing load times at or before the latest merged load."""
    staged = loading.stage(warehouse, definition, loads, records)
    target = warehouse.target(definition.name)
    if staged.accepted:
        active_loads = _get_active_loads(warehouse, definition).unionByName(
            staged.logs[loading.LOADS].filter(is_sound())
        )
        replay_loads = materialize(
            active_loads.filter(col("loaded_at") >= staged.earliest)
        )
        replay_df = _stage_archived_rows(warehouse, definition, replay_loads)
        target.rewrite(
            *_rebuild_versions(
                target, definition, staged.rows, replay_df, replay_loads
            ),
            definition.keys,
            **staged.logs,
        )
    else:
        target.log(**staged.logs)
    warehouse.publish(definition)


def back_out(
    warehouse: Warehouse,
    definition: TableDefinition,
    load_times: Sequence[datetime | str],
) -> DataFrame:
    """Atomically roll back the deliveries at ``load_times``, as if they had never been loaded.

    Only the target and the archive are read. A rolled-back delivery is never reloaded. Rolling it back again, or rolling
    back one that was never loaded, is a no-op. Returns every version from the old and new history with its ``effect``:
    'removed', 'added', 'redated' if only its end timestamp changed, or 'kept'.
    """
    spec = definition.history_spec
    target = warehouse.target(definition.name)
    if spec is None:
        raise ValueError(f"table {definition.name} keeps no versions by key")
    if not target.exists():
        return warehouse.history(definition.name).withColumn("effect", lit("kept"))
    active_loads = materialize(_get_active_loads(warehouse, definition))
    rollback_loads = active_loads.filter(
        _is_in_timestamps(col("loaded_at"), load_times)
    )
    history_df = target.read()
    rollback_times = _collect_load_times(rollback_loads)
    if not rollback_times:
        return history_df.withColumn("effect", lit("kept"))

    rewind_loads = active_loads.filter(
        col("loaded_at") >= timestamp_literal(rollback_times[0])
    )
    staged_df = _stage_archived_rows(warehouse, definition, rewind_loads)
    is_rolled_back = _is_in_timestamps(col(LOADED_AT), rollback_times)
    before_df, after_df = _rebuild_versions(
        target,
        definition,
        staged_df.filter(is_rolled_back),
        staged_df.filter(~is_rolled_back),
        rewind_loads,
    )
    after_df = materialize(after_df)
    diff_df = _diff_versions(before_df, after_df, spec)
    removed_versions = diff_df.filter(col("effect") == "removed").drop("effect")
    target.rewrite(
        before_df,
        after_df,
        spec.keys,
        **{WITHDRAWN: rollback_loads, REMOVED_VERSIONS: removed_versions},
    )
    warehouse.publish(definition)
    unaffected_versions = history_df.join(
        before_df.select(*spec.keys).distinct(), list(spec.keys), "left_anti"
    )
    return diff_df.unionByName(unaffected_versions.withColumn("effect", lit("kept")))


def _get_active_loads(warehouse: Warehouse, definition: TableDefinition) -> DataFrame:
    """Return the decisions for archived loads that were accepted and not rolled back."""
    target = warehouse.target(definition.name)
    archived_loads = loading.past_decisions(target).join(
        warehouse.archive(definition.name).index(), "load_id", "left_semi"
    )
    return archived_loads.filter(is_sound()).join(
        get_rolled_back_load_times(target), "loaded_at", "left_anti"
    )


def _stage_archived_rows(
    warehouse: Warehouse, definition: TableDefinition, loads: DataFrame
) -> DataFrame:
    """Stage the valid rows of ``loads``, treating loads with the same timestamp as one delivery."""
    records = convert_typed(
        warehouse.archive(definition.name).holding(loads), definition
    )
    valid_df, _ = screening.admit(records, loads)
    return valid_df.drop(RECORD_NO).withColumn(LOAD_ID, lit(0).cast("bigint"))


def _collect_load_times(loads: DataFrame) -> list[str]:
    return sorted(
        load_time
        for (load_time,) in loads.select(col("loaded_at").cast("string"))
        .distinct()
        .collect()
    )


def _is_in_timestamps(column: Column, timestamps: Sequence[datetime | str]) -> Column:
    return column.isin([timestamp_literal(str(ts)) for ts in timestamps])


def _rebuild_versions(
    target: HistoryTable,
    definition: TableDefinition,
    affected_df: DataFrame,
    replay_df: DataFrame,
    rewind_loads: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return all versions of the keys in ``affected_df``, before and after replacing ``rewind_loads`` with ``replay_df``."""
    spec = definition.history_spec
    keys = list(definition.keys)
    load_times = _collect_load_times(rewind_loads)
    valid_from, valid_to, is_current = map(col, spec.history.names)
    affected_df = materialize(affected_df.select(*keys).distinct())
    before_df = materialize(join_adaptive(target.read(), affected_df, keys))

    in_replay_range = (valid_from >= timestamp_literal(load_times[0])).eqNullSafe(True)
    external_versions = before_df.filter(
        in_replay_range & ~_is_in_timestamps(valid_from, load_times)
    )
    # Among external versions with the same valid_from, order the one with a non-empty validity interval last.
    tiebreaker = when(valid_to > valid_from, lit(2**63 - 1)).otherwise(
        xxhash64(to_json(spec.attributes))
    )
    external_updates = external_versions.select(
        *definition.column_names, valid_from.alias(LOADED_AT), tiebreaker.alias(LOAD_ID)
    )

    successors = external_versions.select(
        *keys, valid_from.alias(spec.history.valid_to), lit(True).alias("_is_succeeded")
    )
    prior_versions = before_df.filter(~in_replay_range).join(
        successors.distinct(), [*keys, spec.history.valid_to], "left"
    )
    should_reopen = ~is_current & (
        _is_in_timestamps(valid_to, load_times) | col("_is_succeeded")
    )
    reopen_exprs = {
        spec.history.valid_to: when(
            should_reopen, timestamp_literal(spec.history.end_of_time)
        ).otherwise(valid_to),
        spec.history.is_current: when(should_reopen, True).otherwise(is_current),
    }
    staged_df = join_adaptive(replay_df, affected_df, keys).unionByName(
        external_updates
    )
    rewound_df = prior_versions.withColumns(reopen_exprs).select(*before_df.columns)
    return before_df, scd2.upsert_loads(
        rewound_df, staged_df, spec, loading.LOAD_ORDER, col(LOADED_AT)
    )


def _diff_versions(
    before_df: DataFrame, after_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    version_key = struct(*spec.keys, spec.history.valid_from).alias("_identity")
    valid_to = spec.history.valid_to
    old_df, new_df = (
        df.select(version_key, struct("*").alias(name))
        for df, name in ((before_df, "_old"), (after_df, "_new"))
    )
    effect = (
        when(col("_new").isNull(), "removed")
        .when(col("_old").isNull(), "added")
        .when(col("_old")[valid_to] != col("_new")[valid_to], "redated")
        .otherwise("kept")
    )
    joined_df = old_df.join(new_df, "_identity", "full_outer").withColumn(
        "_version", coalesce("_new", "_old")
    )
    return joined_df.select("_version.*", effect.alias("effect"))
