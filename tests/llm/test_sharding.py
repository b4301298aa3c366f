"""Test shard sizes, stratification by source and slot assignment."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit, when

from quayload.llm import queries
from quayload.llm.frames import numbered
from quayload.llm.sharding import assign_shards, write_shards
from quayload.sources.tables import read_table
from tests.helpers import assert_rows_equal, settings
from tests.llm.corpus import make_edge_case_rows, create_corpus, uses_python_udf

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert (
        max(sizes[shard] for shard in range(num_shards))
        - min(sizes[shard] for shard in range(num_shards))
        <= 1
    )


@pytest.fixture
def mixed(spark):
    """Create a corpus with one source holding half the rows, seven medium sources and 100 single-row sources."""
    doc_id = col("id")
    source = when(doc_id < 1500, -1).when(doc_id < 2903, doc_id % 7).otherwise(doc_id)
    return spark.range(3003).select(
        doc_id.alias("doc_id"), source.alias("source"), lit("same").alias("text")
    )


def test_shards_are_stratified_by_source(spark, mixed):
    with settings(spark, NO_COALESCE_SETTINGS):
        sharded = assign_shards(mixed, 10)
        rows = sharded.collect()
    assert_shards_balanced_and_contiguous(rows, 10)
    source_counts = Counter(row.source for row in rows)
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    assert all(
        abs(source_shard_counts[source, shard] - source_counts[source] / 10) < 4
        for source in range(-1, 7)
        for shard in range(10)
    )
    assert (
        max(
            Counter(
                row.shard for row in rows if source_counts[row.source] == 1
            ).values()
        )
        < 25
    )
    assert not uses_python_udf(sharded)


def test_assignment_depends_on_seed_not_partitioning(mixed):
    baseline = assign_shards(mixed, 4, seed=1)
    assert_rows_equal(assign_shards(mixed.repartition(5), 4, seed=1), baseline)
    assert assign_shards(mixed, 4, seed=2).intersect(baseline).count() < 30


@pytest.mark.parametrize("shards", [1, 4, 20])
def test_edge_case_rows_each_get_one_slot(spark, shards):
    docs = create_corpus(spark, make_edge_case_rows()).withColumn(
        "source", when(col("doc_id") > 3, "web")
    )
    sharded = assign_shards(docs, shards)
    assert_shards_balanced_and_contiguous(sharded.collect(), shards)
    assert_rows_equal(sharded.drop("shard", "slot"), docs.drop("shard", "slot"))


def test_empty_corpus_returns_no_rows(mixed):
    assert assign_shards(mixed.limit(0), 3).collect() == []


def test_shard_files_are_sorted_by_slot(spark, mixed, tmp_path):
    with settings(spark, NO_COALESCE_SETTINGS):
        write_shards(assign_shards(mixed, 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1001))


def test_row_numbers_are_contiguous_across_partitions(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_rows_equal(
            numbered(spark.range(1000), [desc("id")], "at"),
            [(value, 999 - value) for value in range(1000)],
        )


def test_query_reports_size_and_checksum_per_document(spark, sample_dir):
    rows = queries.stratified_shards(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(rows, queries.NUM_SHARDS)
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
