"""Shared streaming utilities: the file source, exactly-once writes and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from quayload.functions.values import column
from quayload.sources.stored import StoredTable

# State never expires, so use RocksDB to keep it off the JVM heap. Session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in ``folder`` and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task. Aggregating combines them before the shuffle.
    """
    grouped = df.withColumn("_batch_time", current_timestamp()).groupBy(
        *map(column, df.columns)
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def start(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _temporary_default_settings(df.sparkSession, STATE_SETTINGS):
        return writer.foreachBatch(process_batch).start()


def start_table_stream(
    table: StoredTable,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream as the only writer to ``table``.

    ``write_batch`` must use the batch ID as the commit number so that replayed batches can be detected.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_number():
            write_batch(batch_df, batch_id)
        else:
            # Force evaluation: Spark commits a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return start(
        df, write_if_uncommitted, f"{table.path}/checkpoint", output_mode, interval
    )


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set any unset ``settings``. A query copies the session config at startup, so they need not last."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
