"""Test token files and packed sequences against reference tokenization of the full text."""

from __future__ import annotations

import itertools
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayload.llm import packing, queries
from quayload.llm.token_store import Layout, TokenStore
from quayload.llm.tokens import Encoding
from quayload.sources.tables import read_table
from tests.helpers import assert_rows_equal, settings
from tests.llm.corpus import make_edge_case_rows, create_corpus, generate_prose

EOS_TOKEN_ID = 2


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def encode_with_eos(text: str | None, end: int = EOS_TOKEN_ID) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, end]


def as_bytes(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def build_expected_token_rows(rows) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    encoded = [encode_with_eos(text) for _, text in sorted_rows]
    start_offsets = itertools.accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(sorted_rows, start_offsets, encoded, strict=False)
    ]


@pytest.fixture(scope="module")
def encoding(spark) -> Encoding:
    return Encoding.load(
        spark, queries.TOKENIZER_FILE, end_id=EOS_TOKEN_ID, by_word=True
    )


EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "́",
    "e",
    "Σ",
    "İ",
    "'s",
    "'",
    "7",
    "!",
    "<|endoftext|>",
    "東",
]


@example_settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4), max_size=12).map(
        "".join
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoding, text):
    assert encoding.encode(pa.array([text]))[0].tolist() == encode_with_eos(text)


def test_word_cache_eviction_does_not_change_tokens(encoding):
    small_cache_encoding = replace(encoding, remembered_words=10)
    assert small_cache_encoding.encode(pa.array([generate_prose(1, 500)]))[
        0
    ].tolist() == encode_with_eos(generate_prose(1, 500))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    with pytest.raises(ValueError, match="white space"):
        Encoding.load(spark, "byte_bpe_50k.json", end_id=EOS_TOKEN_ID, by_word=True)
    token_ids, _ = Encoding.load(
        spark, "byte_bpe_50k.json", end_id=EOS_TOKEN_ID
    ).encode(pa.array(["Hello world"]))
    assert token_ids.tolist() == [15496, 995, EOS_TOKEN_ID]


def test_edge_case_rows_round_trip_in_order(spark, encoding, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_prose(doc_id, 30)) for doc_id in range(100, 10, -1)),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = TokenStore.write(create_corpus(spark, rows), str(tmp_path), encoding)
    expected = build_expected_token_rows(rows)
    assert_rows_equal(store.documents(), expected)

    token_stream = [token for *_, ids in expected for token in ids]
    for start, stop in (
        (len(token_stream) - 3000, len(token_stream) - 17),
        (len(token_stream), len(token_stream) + 5),
    ):
        span = sorted(store.span(start, stop).collect(), key=lambda row: row.start)
        assert [token for row in span for token in row.token_ids] == token_stream[
            start:stop
        ]


@pytest.mark.parametrize(
    ("name", "used"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_configured_layout(
    spark, encoding, tmp_path, capsys, name, used
):
    docs = create_corpus(
        spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(600)]
    )
    store = TokenStore.write(
        docs,
        str(tmp_path),
        encoding,
        Layout(name, row_group_bytes=32 << 10, page_rows=16),
    )
    (file,) = (tmp_path / "tokens").glob("*.parquet")
    metadata = pq.read_metadata(file)
    doc_id_column = metadata.row_group(0).column(0)
    token_ids_column = metadata.row_group(0).column(4)
    assert (
        metadata.num_row_groups > 2
        and used in token_ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and token_ids_column.has_offset_index

    store.metadata().filter("doc_id = 77").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,77)" in plan and "token_ids" not in plan
    assert store.documents().filter("doc_id = 77").first().token_ids == encode_with_eos(
        generate_prose(77)
    )


def test_token_query_returns_checksums(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*row[:3], zlib.crc32(as_bytes(row[3])))
        for row in build_expected_token_rows(rows)
    ]
    assert_rows_equal(queries.token_parquet(spark, sample_dir), expected)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_each_bin_minimizes_slack_given_longest_remaining_chunk(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in packing.plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = {
                longest + sum(subset)
                for size in range(9)
                for subset in itertools.combinations(others, size)
            }
            assert pattern <= remaining and sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            remaining -= pattern
    assert not remaining


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**9, 10**10) // (length + 200)
        for length in range(1, 2049)
    }
    plan = list(packing.plan_bins(histogram, 2048))
    assert len(plan) < 3 * 2048
    assert (
        sum(num_bins for _, num_bins in plan)
        < 1.0001 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_packed_sequences_contain_every_token_once(spark, encoding):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(10, 90)),
    ]
    packed = packing.pack(
        packing.tokenize_and_chunk(create_corpus(spark, rows), encoding, 128), 128
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * 128
    )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed.collect()
    ]
    expected = [
        (doc_id, chunk_index, 128 * chunk_index, as_bytes(list(ids)))
        for doc_id, text in rows
        for chunk_index, ids in enumerate(itertools.batched(encode_with_eos(text), 128))
    ]
    assert_rows_equal(actual, expected)


def test_packing_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    schema = (
        "doc_id long, piece int, length long, _rank string, _run string, offset string"
    )
    packed = packing.pack(
        spark.createDataFrame(
            [(1, 0, 3, "a", "b", "c"), (2, 0, 5, "a", "b", "c")], schema
        ),
        8,
    )
    assert_rows_equal(packed, [(1, 0, 3, "a", "b", 5, 0), (2, 0, 5, "a", "b", 0, 0)])
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(packed, 4)


def test_packing_query_uses_minimum_number_of_sequences(spark, sample_dir):
    rows = queries.minimum_slack_packing(spark, sample_dir).collect()
    tokens_by_doc = {
        doc.doc_id: encode_with_eos(doc.text, end=0)
        for doc in read_table(spark, sample_dir, "documents").collect()
    }
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        assert row.ids_crc32 == zlib.crc32(
            as_bytes(tokens_by_doc[row.doc_id][2048 * row.piece :][:2048])
        )
        seq_lengths[row.sequence_id] += row.length
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(seq_lengths.values()) == total_tokens
        and max(seq_lengths.values()) == 2048
        and len(seq_lengths) == -(-total_tokens // 2048)
    )


def test_empty_corpus_returns_no_rows(spark, encoding, tmp_path):
    assert (
        TokenStore.write(create_corpus(spark, []), str(tmp_path), encoding)
        .checksums()
        .collect()
        == []
    )
    assert queries.packing_report(create_corpus(spark, [])).collect() == []
