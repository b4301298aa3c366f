"""Test WARC round trips and handling of corrupt archives. All pages and URLs are synthetic."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.sql.functions import col, when

from quayload.llm import queries, warc
from quayload.llm.warc_format import (
    DICTIONARY_MAGIC,
    WarcError,
    parse_record,
    read_frames,
    render_record,
)
from quayload.llm.warc_sql import ARCHIVED_PAGES
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, create_corpus, generate_prose

HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-03-01T00:00:00Z",
}
RECORD = render_record(HEADER_FIELDS, b"hello")


def create_pages(spark, rows):
    pages = create_corpus(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    return pages.withColumn(
        "url", when(col("page_id") > 2, "http://example.org/é a\r\nWARC-Type: forged")
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample_dir), sample_dir, ARCHIVED_PAGES
    )


def test_edge_case_pages_and_revisits_match_sql(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (6, generate_prose(5)),
        (None, generate_prose(5)),
        (30, f"\r\n\r\n{RECORD.decode()}"),
    ]
    rows += [(20, "é" * 50), (21, "é" * 50), (22, "x" * 99), (23, "x" * 99)]
    create_pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        queries.warc_round_trip(spark, str(tmp_path)), str(tmp_path), ARCHIVED_PAGES
    )


def test_archives_roll_over_and_records_decode_from_their_offsets(spark, tmp_path):
    rows = [(page_id, generate_prose(page_id)) for page_id in range(900)]
    manifest = warc.write_archives(
        create_pages(spark, rows).coalesce(1),
        str(tmp_path / "a b%"),
        archive_bytes=150_000,
    )
    records = warc.read_archives(manifest)
    assert manifest.count() > 2
    assert_rows_equal(
        records.select(
            col("fields")["warc-page-id"].cast("long"), col("payload").cast("string")
        ),
        rows,
    )

    record = records.filter(col("fields")["warc-page-id"] == "7").first()
    content = Path(record.path.removeprefix("file:")).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decoded = zstandard.ZstdDecompressor(dictionary).decompress(
        content[record.offset :][: record.length]
    )
    assert magic == DICTIONARY_MAGIC and decoded.endswith(
        generate_prose(7).encode() + b"\r\n\r\n"
    )
    assert (
        record.fields["warc-target-uri"]
        == "http://example.org/%C3%A9%20a%0D%0AWARC-Type:%20forged"
    )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_uncompressed_and_compressed_dictionaries(pack):
    records = [
        render_record(HEADER_FIELDS, generate_prose(seed).encode())
        for seed in range(100)
    ]
    dictionary = zstandard.train_dictionary(4096, records)
    dictionary_bytes = pack(dictionary.as_bytes())
    compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    archive = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary_bytes))
        + dictionary_bytes
        + skippable_frame.join(map(compress, records))
    )
    assert [frame.content for frame in read_frames(io.BytesIO(archive))] == records


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9", "unknown version"),
        (b"WARC-Date: ", b"Date: ", "missing warc-date"),
        (b"WARC-Type: ", b"WARC-Type ", "no colon"),
        (b"Content-Length: 5", b"Content-Length: 4", "has 5 bytes"),
        (b"hello\r\n\r\n", b"hello", "two line breaks"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "content-length is 5"),
        (b"hello", b"jello", "warc-block-digest"),
    ],
)
def test_rejects_invalid_records(old, new, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_parses_base32_digests_and_folded_headers():
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    record = parse_record(
        render_record(
            {**HEADER_FIELDS, "WARC-Payload-Digest": digest, "Note": "one\r\n two"},
            b"hello",
        )
    )
    assert record.payload == b"hello" and record.fields["note"] == "one two"


def test_recovers_valid_records_from_corrupt_archive(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    frame = compress(RECORD)
    bad_checksum_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    corrupt_archive = (
        frame
        + bad_checksum_frame
        + frame
        + b"noise"
        + compress(b"?")
        + frame
        + frame[:20]
    )
    (tmp_path / "damaged.warc.zst").write_bytes(corrupt_archive)
    (tmp_path / "empty.warc.zst").touch()
    paths_df = spark.createDataFrame(
        [(str(file),) for file in tmp_path.iterdir()], "path string"
    )
    for files_df in (paths_df, spark.read.format("binaryFile").load(str(tmp_path))):
        rows = warc.read_archives(files_df).orderBy("offset").collect()
        assert [row.payload for row in rows] == [
            b"hello",
            None,
            b"hello",
            None,
            None,
            b"hello",
            None,
        ]
        assert all((row.payload is None) == bool(row.error) for row in rows)


def test_empty_input_round_trips_to_no_rows(spark, tmp_path):
    manifest = warc.write_archives(create_pages(spark, []), str(tmp_path))
    assert warc.describe_pages(warc.read_archives(manifest)).collect() == []
