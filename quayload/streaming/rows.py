"""Streaming jobs for data rows, independent of arrival order and batch boundaries. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayload.operators.quality import MAX_MISSING_SHARE, run_column_checks
from quayload.operators.scd2 import HistorySpec, deduplicate_batch
from quayload.session import materialize
from quayload.sources.stored import StoredTable
from quayload.streaming.runner import deduplicate_stream, start_table_stream


def drop_duplicates(
    rows: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct row to ``table`` exactly once, no matter how late its duplicates arrive."""
    return start_table_stream(
        table, deduplicate_stream(rows), table.append, "update", interval
    )


def upsert_latest_per_key(
    rows: DataFrame,
    table: StoredTable,
    spec: HistorySpec,
    interval: str | None = None,
    max_writes: int = 200,
) -> StreamingQuery:
    """Upsert the latest row per key into ``table``, with the key's running row count in ``rows_seen``.

    Each micro-batch writes only the keys it contains. The stream is the table's only writer, so it also compacts the
    table once it reaches ``max_writes`` live commits.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if len(table.live_commits()) < max_writes:
            table.update(batch_df, spec.keys, batch_id)
        else:
            updates_df = materialize(batch_df)
            table.replace(
                updates_df.unionByName(
                    table.read().join(updates_df, list(spec.keys), "left_anti")
                ),
                batch_id,
            )

    return start_table_stream(
        table,
        deduplicate_batch(rows, spec, count_as="rows_seen"),
        write_batch,
        "update",
        interval,
    )


def check_columns(
    rows: DataFrame,
    results: StoredTable,
    threshold: float = MAX_MISSING_SHARE,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``results`` updated with the output of ``run_column_checks`` over all rows received so far."""
    return start_table_stream(
        results,
        run_column_checks(rows, threshold),
        results.replace,
        "complete",
        interval,
    )
