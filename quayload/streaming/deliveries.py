"""Maintain an SCD2 history table from a stream of typed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayload.definitions import TableDefinition
from quayload.plans import incremental
from quayload.sources.warehouse import Warehouse
from quayload.streaming.runner import start


def ingest_deliveries(
    df: DataFrame,
    warehouse: Warehouse,
    definition: TableDefinition,
    delivered_at: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive and merge the deliveries in ``df``, one per ``delivered_at`` value, creating the table if needed.

    Loads are idempotent: the target tracks what it has loaded, so replayed batches and redelivered rows have no effect.
    A delivery may span micro-batches or arrive out of order. Its rows are merged at the correct point in the history,
    and only the affected keys are reprocessed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incremental.load_deliveries(
            warehouse, warehouse.create_tables(definition), batch_df, delivered_at
        )

    return start(
        df,
        process_batch,
        f"{warehouse.root}/checkpoints/deliveries/{definition.name}",
        interval=interval,
    )
