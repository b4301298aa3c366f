"""Helpers for running NumPy code over the partitions of a corpus in size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayload.session import get_shared_folder
from quayload.sources.folders import create_file

Batches = Iterator[pa.RecordBatch]

# Processing a batch takes tens of bytes per character and is fastest when that working set fits in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18

# The JVM and Python both hold several off-heap copies of a batch, and a default-sized text batch takes tens of MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

_VALUES_PER_CHUNK = 1 << 14
_SUMMING_TASKS_PER_CORE = 4

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it only has to be installed on the driver."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    zip_path = f"{get_shared_folder(spark)}/{package}/library-{uuid.uuid4().hex}.zip"
    create_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Ship this package and run ``mapInArrow``, using small batches unless the session configures a batch size."""
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``map_batches`` with about ``TEXT_BATCH_BYTES`` of ``text`` per batch. A longer text gets its own batch.

    Before ``func`` runs, null texts are replaced with empty strings and invalid UTF-8 bytes with U+FFFD.
    """
    sanitized_df = df.withColumn("text", make_valid_utf8(coalesce("text", lit(""))))
    return map_batches(
        sanitized_df, lambda batches: func(_split_batches(batches)), schema
    )


def sum_over_texts(
    df: DataFrame, add_batch: Callable[[np.ndarray, pa.RecordBatch], None], size: int
) -> np.ndarray:
    """Aggregate ``df`` into a vector of length ``size`` by calling ``add_batch(total, batch)`` on every batch.

    Each task holds one vector, and the task count scales with the cluster size rather than the data size. The partial
    vectors are summed chunk by chunk on the executors, so the driver collects only the final result.
    """

    def serialize_chunks(chunks: dict[int, np.ndarray]) -> Batches:
        if chunks:
            compressed = [
                zstandard.compress(values.tobytes(), 1) for values in chunks.values()
            ]
            yield pa.record_batch(
                {"start": pa.array(chunks.keys(), pa.int64()), "packed": compressed}
            )

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size)
        for batch in batches:
            add_batch(total, batch)
        chunks = {
            start: total[start : start + _VALUES_PER_CHUNK]
            for start in range(0, size, _VALUES_PER_CHUNK)
        }
        return serialize_chunks(
            {start: values for start, values in chunks.items() if values.any()}
        )

    def merge_chunks(batches: Batches) -> Batches:
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, compressed in zip(*batch.to_pydict().values(), strict=True):
                chunks[start] = chunks.get(start, 0) + np.frombuffer(
                    zstandard.decompress(compressed)
                )
        return serialize_chunks(chunks)

    schema = "start long, packed binary"
    num_partitions = (
        _SUMMING_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums = map_texts(df.coalesce(num_partitions), sum_partition, schema)
    result = np.zeros(size)
    for start, compressed in map_batches(
        partial_sums.repartition("start"), merge_chunks, schema
    ).collect():
        result[start : start + _VALUES_PER_CHUNK] = np.frombuffer(
            zstandard.decompress(compressed)
        )
    return result


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        # Add a fixed per-row overhead to bound the row count of batches with very short texts.
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 256, dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            start_offset = end_offsets[start - 1] if start else 0
            end = max(
                start + 1,
                int(
                    np.searchsorted(
                        end_offsets, start_offset + TEXT_BATCH_BYTES, side="right"
                    )
                ),
            )
            yield batch.slice(start, end - start)
            start = end


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
