"""Sharding that preserves the corpus's source distribution, using proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. Row ``r`` of ``n`` gets the fractional rank
``(r + phase) / n``, which spreads every source evenly over the unit interval. Sorting by fractional rank interleaves
the sources, so they are proportionally represented in any contiguous range, including any shard or part of one.

Both rankings are range sorts over a few narrow columns, so they tolerate arbitrary skew in sources and in duplicate
ids. The texts are shuffled once, to join them to their positions. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, pmod, xxhash64

from quayload.llm.frames import unique_column_name, numbered, prepare_for_join


def assign_shards(
    docs: DataFrame, num_shards: int, *, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (zero-based position in the shard). Shard sizes differ by at most one row.

    Assignments depend on the ids, strata and seed, not on the partitioning. Texts, including null ones, pass through at
    any length. Null strata and ids are treated as regular values, and duplicate rows each get their own slot. Existing
    ``shard`` and ``slot`` columns are replaced and all others kept. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    stratum_key = xxhash64(lit(seed), col(stratum_col))
    row_key = xxhash64(stratum_key, "doc_id")
    interleaved = _interleave(
        docs.select(stratum_key.alias("stratum"), row_key.alias("key"))
    )
    total_rows = max(interleaved.count(), 1)

    key_col = unique_column_name(docs, "key")
    pos_col = unique_column_name(docs, "position")
    positions = interleaved.select(
        col("key").alias(key_col), col("position").alias(pos_col)
    )
    shard = _integer_divide(col(pos_col) * num_shards, total_rows)
    shard_start = _integer_divide(shard * total_rows + num_shards - 1, num_shards)
    output_columns = {"shard": shard.cast("int"), "slot": col(pos_col) - shard_start}
    return (
        _assign_positions(docs.withColumn(key_col, row_key), positions, key_col)
        .withColumns(output_columns)
        .drop(key_col, pos_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory. Each shard's files, sorted by name, are in slot order."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _interleave(keys: DataFrame) -> DataFrame:
    """Assign each row a global ``position``, ordered by its fractional rank within its stratum."""
    ranked = numbered(keys, ["stratum", "key"], "rank")
    strata = ranked.groupBy("stratum").agg(
        F.min("rank").alias("first_rank"), count("*").alias("size")
    )
    # Use a per-stratum phase; otherwise all single-row sources would end up in the middle shard.
    phase = (pmod(xxhash64("stratum"), lit(1 << 20)) + 0.5) / (1 << 20)
    fraction = (col("rank") - col("first_rank") + phase) / col("size")
    fractional_ranks = ranked.join(prepare_for_join(strata), "stratum").select(
        fraction.alias("fraction"), "key"
    )
    return numbered(fractional_ranks, ["fraction", "key"], "position")


def _assign_positions(docs: DataFrame, positions: DataFrame, key_col: str) -> DataFrame:
    """Join documents one-to-one to ``positions`` on ``key_col``. Both sides must have the same row count per key.

    Rows with duplicate keys are numbered in key order on both sides and joined on that row number to avoid skew.
    """
    duplicate_keys = prepare_for_join(
        positions.groupBy(key_col).count().filter("count > 1").select(key_col)
    )
    if duplicate_keys.isEmpty():
        return docs.join(positions.hint("merge"), key_col)
    unique_docs, unique_positions = (
        df.join(duplicate_keys, key_col, "left_anti") for df in (docs, positions)
    )
    row_num_col = unique_column_name(docs, "turn")
    dup_docs = numbered(
        docs.join(duplicate_keys, key_col, "left_semi"),
        [key_col, "doc_id", xxhash64("text")],
        row_num_col,
    )
    dup_positions = numbered(
        positions.join(duplicate_keys, key_col, "left_semi"),
        positions.columns,
        row_num_col,
    ).drop(key_col)
    joined_duplicates = dup_docs.join(dup_positions.hint("merge"), row_num_col).drop(
        row_num_col
    )
    return unique_docs.join(unique_positions.hint("merge"), key_col).unionByName(
        joined_duplicates
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))
