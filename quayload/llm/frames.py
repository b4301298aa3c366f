"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
    xxhash64,
)

from quayload.session import materialize, materialize_and_measure, new_work_folder
from quayload.sources.folders import file_size

# Maximum row count for broadcasting a DataFrame of fixed-width columns. Larger ones use a shuffle join.
BROADCAST_ROWS = 500_000

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33
_ROW_GROUP_BYTES = 128 << 20


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file input across all cores, as it may be one row group that only one task reads."""
    spark = docs.sparkSession
    files = docs.inputFiles()
    if len(files) == 1 and file_size(spark, unquote(files[0])) <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back. Unlike a checkpoint, it is compressed and columnar."""
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def prepare_for_join(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of fixed-width columns and add a broadcast hint if it is small enough.

    Otherwise, use a sort-merge join that reshuffles both sides so Spark can split skewed partitions. Skew join
    optimization does not apply to a side that comes directly from an aggregation.
    """
    df, (row_count,) = materialize_and_measure(df, count("*"))
    return broadcast(df) if row_count <= BROADCAST_ROWS else df.hint("merge")


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop all rows of ``docs`` whose ``doc_id`` is in ``rejected``, using a null-safe anti join."""
    join_key = unique_column_name(docs, "rejected")
    rejected_ids = prepare_for_join(rejected.select(col("doc_id").alias(join_key)))
    return docs.join(rejected_ids, col("doc_id").eqNullSafe(col(join_key)), "left_anti")


def range_partition(df: DataFrame, sort_cols: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort ``df``, avoiding skew when many rows share a sort key.

    Ties are broken by source partition id, which, unlike a row number, is stable across task retries.
    """
    tiebreak_col = unique_column_name(df, "origin")
    partitioned = df.withColumn(tiebreak_col, spark_partition_id()).repartitionByRange(
        *sort_cols, tiebreak_col
    )
    return partitioned.drop(tiebreak_col).sortWithinPartitions(*sort_cols)


def numbered(df: DataFrame, sort_cols: Sequence[str | Column], name: str) -> DataFrame:
    """Add a zero-based global row number ordered by ``sort_cols``, without moving all rows to one partition.

    Rows are range-partitioned and numbered within each partition. The driver collects only one count per partition.
    """
    partitioned = materialize(
        range_partition(df, sort_cols).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_idx = col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    counts = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return partitioned.withColumn(name, offset_array[partition_id] + row_idx)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Drop nulls and deduplicate to one binary ``label`` per ``doc_id``. Conflicting labels resolve to 1."""
    non_null = labels.filter(col("doc_id").isNotNull() & col("label").isNotNull())
    return non_null.groupBy("doc_id").agg(
        F.max((col("label").cast("int") != 0).cast("int")).alias("label")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a deterministic sample of at most ``max_rows`` labelled ids."""
    matched_labels = clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_rows)
    return select_texts(docs).join(broadcast(materialize(sampled_labels)), "doc_id")
