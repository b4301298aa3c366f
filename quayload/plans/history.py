"""Jobs that maintain a single SCD2 history table from already typed batches."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayload.operators import history_upkeep, scd2
from quayload.operators.scd2 import DEFAULT_HISTORY, HistoryColumns, HistorySpec
from quayload.sources.stored import HistoryTable

# Names of the logs where these jobs store rejected rows in full.
KEYLESS_ROWS = "keyless_rows"
UNREPAIRABLE_ROWS = "unrepairable_rows"

_log = logging.getLogger(__name__)


class MergeReport(NamedTuple):
    """The key and attribute columns used by a merge, and any history columns it added."""

    key_columns: tuple[str, ...]
    attribute_columns: tuple[str, ...]
    added_columns: tuple[str, ...]


def add_history_columns(
    table: HistoryTable,
    as_of: Column,
    history_columns: HistoryColumns = DEFAULT_HISTORY,
) -> tuple[str, ...]:
    """Add missing history columns to a stored table and return their names. Skip the write if none are missing."""
    existing_columns = table.schema().names
    missing_columns = tuple(
        name for name in history_columns.names if name not in existing_columns
    )
    if missing_columns:
        table.replace(scd2.add_history_columns(table.read(), as_of, history_columns))
    return missing_columns


def merge_batch(
    table: HistoryTable,
    staged_df: DataFrame,
    spec: HistorySpec,
    as_of: Column,
    initial: DataFrame | None = None,
) -> MergeReport:
    """Apply one batch as an SCD2 upsert in a single write, and log rows with a missing key.

    If the table doesn't exist, it is seeded from ``initial`` when given and otherwise starts empty.
    """
    logs = {KEYLESS_ROWS: staged_df.filter(~spec.has_key)}
    if table.exists():
        added_columns = add_history_columns(table, as_of, spec.history)
        table.update(
            scd2.upsert(table.current(), staged_df, spec, as_of, only_changed=True),
            spec.keys,
            **logs,
        )
    else:
        target_df = staged_df.limit(0) if initial is None else initial
        added_columns = tuple(
            name for name in spec.history.names if name not in target_df.columns
        )
        table.replace(scd2.upsert(target_df, staged_df, spec, as_of), **logs)
    report = MergeReport(spec.keys, spec.tracked, added_columns)
    _log.info("merged a batch into %s: %s", table.path, report)
    return report


def backfill(
    table: HistoryTable, df: DataFrame, spec: HistorySpec, loaded_at: Column
) -> None:
    """Overwrite the table with history built from ``df``, treating rows with the same ``loaded_at`` as one delivery."""
    deliveries = df.withColumn("_loaded_at", loaded_at).filter(
        col("_loaded_at").isNotNull()
    )
    table.replace(
        scd2.build_history(deliveries, spec, ["_loaded_at"], col("_loaded_at"))
    )


def write_repaired(
    table: HistoryTable, corrupt_df: DataFrame, spec: HistorySpec
) -> None:
    """Repair ``corrupt_df``, overwrite the table and log unrepairable rows. The input may come from the same table."""
    repaired_df, unrepairable_df = history_upkeep.repair_history(corrupt_df, spec)
    table.replace(repaired_df, **{UNREPAIRABLE_ROWS: unrepairable_df})
