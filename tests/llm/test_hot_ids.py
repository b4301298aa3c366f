"""Test key skew: rows with duplicate or null IDs get complete results and are never all shuffled to one task."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col

from quayload.llm import frames, near_duplicates, queries
from quayload.llm.sharding import assign_shards
from quayload.llm.token_store import TokenStore
from quayload.llm.tokens import Encoding
from tests.helpers import assert_rows_equal, settings
from tests.llm.corpus import (
    create_skewed_corpus,
    get_max_partition_rows,
    generate_prose,
)

ROW_COUNT = 3000


@pytest.fixture(autouse=True)
def many_ranges(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbering_spreads_ties_across_partitions(spark):
    numbered_df = frames.numbered(
        create_skewed_corpus(spark, ROW_COUNT).select("doc_id"), ["doc_id"], "at"
    )
    sorted_ids = sorted(
        (row.doc_id for row in numbered_df.collect()),
        key=lambda doc_id: (doc_id is not None, doc_id),
    )
    assert_rows_equal(numbered_df, zip(sorted_ids, range(ROW_COUNT), strict=True))
    assert get_max_partition_rows(numbered_df) < ROW_COUNT / 4


def test_hot_key_rows_get_unique_slots(spark):
    docs = create_skewed_corpus(spark, ROW_COUNT)
    sharded = assign_shards(docs, 6)
    assert_rows_equal(
        sharded.select("shard", "slot"),
        itertools.product(range(6), range(ROW_COUNT // 6)),
    )
    assert_rows_equal(sharded.drop("shard", "slot"), docs)
    assert get_max_partition_rows(sharded) < ROW_COUNT / 4


def test_hot_key_slots_are_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    docs = create_skewed_corpus(spark, 300)
    expected = assign_shards(docs, 6).collect()
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    assert_rows_equal(assign_shards(docs.repartition(5), 6), expected)


def test_hot_key_rows_span_multiple_token_files(spark, tmp_path):
    docs = create_skewed_corpus(spark, ROW_COUNT)
    encoding = Encoding.load(spark, queries.TOKENIZER_FILE, end_id=2, by_word=True)
    rows = (
        TokenStore.write(docs, str(tmp_path), encoding)
        .metadata()
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in rows] == [
        row.doc_id for row in docs.orderBy("doc_id").collect()
    ]
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in itertools.pairwise(rows)
    )
    rows_per_part = Counter(
        row.part
        for row in spark.read.parquet(str(tmp_path / "tokens")).select("part").collect()
    )
    assert max(rows_per_part.values()) < ROW_COUNT / 4


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    original_compare = near_duplicates._compare_tiles
    text_counts = []

    def spy_compare_tiles(tile_assignments, texts, similarity):
        text_counts.append(texts.count())
        return original_compare(tile_assignments, texts, similarity)

    monkeypatch.setattr(near_duplicates, "_compare_tiles", spy_compare_tiles)
    docs = create_skewed_corpus(spark, 300).filter(col("doc_id").isNotNull())
    near_duplicate = spark.createDataFrame(
        [(-1, f"{generate_prose(1)} more", "web")], docs.schema
    )
    duplicates = near_duplicates.find_duplicate_clusters(
        docs.union(near_duplicate)
    ).filter("is_duplicate")
    assert_rows_equal(duplicates, [(1, -1, True)] * 100)
    assert set(text_counts) == {2}
