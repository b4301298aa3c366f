"""Tests for reading and writing files on disk. All data is synthetic, including the deliberately corrupted bytes."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from quayload.operators import csv_files, json_lines
from quayload.operators.arrivals import with_table_and_format
from quayload.queries import arrivals, reading
from quayload.queries.common_sql import STAFF_COLUMNS, expand_template
from quayload.sources import files, records
from quayload.sources.tables import read_tables
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_rows_equal, settings

SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "150",
    "spark.sql.files.openCostInBytes": "10",
}


def group_payloads_by_file(df):
    payloads_by_file = defaultdict(list)
    for row in sorted(df.collect()):
        payloads_by_file[row.file_id].append(bytes(row.payload))
    return sorted(payloads_by_file.values())


@pytest.mark.parametrize("line_bits", [1, 14])
@pytest.mark.parametrize(
    "blocks", [{}, SMALL_PARTITION_SETTINGS], ids=["whole files", "tiny splits"]
)
def test_csv_records_are_read_across_block_boundaries(
    spark, tmp_path, monkeypatch, blocks, line_bits
):
    monkeypatch.setattr(records, "BLOCK_LINE_BITS", line_bits)
    rng = random.Random(1)
    fields = [
        b"",
        b"plain",
        b"caf\xe9",
        b'"a,b"',
        b'"say ""hi"""',
        b'"two\r\nlines"',
        b'"' + b'long ""one""\n' * 40 + b'"',
    ]
    contents = [
        [b",".join(rng.choices(fields, k=3)) for _ in range(15)] for _ in range(3)
    ]
    for file_no, (content, line_ending) in enumerate(
        zip(contents, [b"\n", b"\r\n", b"\n"], strict=True)
    ):
        (tmp_path / f"{file_no}.csv").write_bytes(
            line_ending.join(content) + line_ending * (file_no < 2)
        )
    with settings(spark, blocks):
        records_df = records.read_csv_records(spark, [str(tmp_path)])
        assert group_payloads_by_file(records_df) == sorted(contents)
        assert records_df.filter("record_no = 0").count() == 3


@pytest.mark.parametrize("bad_line", [b'1,"open', b'1,5" pipe'])
def test_unmatched_quote_affects_only_its_own_line(spark, tmp_path, bad_line):
    lines = [b"a,b", bad_line, *[b"%d,x" % i for i in range(94)]]
    (tmp_path / "0.csv").write_bytes(b"\n".join(lines))
    (tmp_path / "1.csv").write_bytes(b"\n".join([*lines, b'2,"a\nb"']))
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert group_payloads_by_file(
            records.read_csv_records(spark, [str(tmp_path)])
        ) == [lines, [*lines, b'2,"a\nb"']]


@pytest.mark.parametrize("line_bits", [0, 2, 14])
def test_randomly_quoted_csv_matches_sequential_parser(
    spark, tmp_path, monkeypatch, line_bits
):
    monkeypatch.setattr(records, "BLOCK_LINE_BITS", line_bits)
    rng = random.Random(line_bits)
    texts = [
        "".join(rng.choices(['"', '"', ",", "a", "\n", "\n", ',"', '",'], k=300)) + "z"
        for _ in range(25)
    ]
    for file_no, text in enumerate(texts):
        (tmp_path / f"{file_no}.csv").write_text(text)
    expected = sorted(
        [
            record.encode()
            for record in brute_force.assemble_csv_records(text.split("\n"))
        ]
        for text in texts
    )
    assert (
        group_payloads_by_file(records.read_csv_records(spark, [str(tmp_path)]))
        == expected
    )


def test_multiline_field_has_no_line_limit(spark, tmp_path):
    content = [b"a,b", b'1,"' + b"x\n" * 100_005 + b'"', b"2,y"]
    (tmp_path / "long.csv").write_bytes(b"\n".join(content))
    assert group_payloads_by_file(records.read_csv_records(spark, [str(tmp_path)])) == [
        content
    ]


def test_only_multiline_records_are_shuffled(spark, tmp_path, capsys):
    def explain_csv_read(file_name, content):
        (tmp_path / file_name).write_bytes(content)
        records.read_csv_records(spark, [str(tmp_path / file_name)]).explain()
        return capsys.readouterr().out

    assert "Exchange hash" not in explain_csv_read("plain.csv", b'a,b\n1,"x,y"\n')
    single_line_plan, multiline_plan = explain_csv_read(
        "broken.csv", b'a,b\n1,"x\ny"\n'
    ).split("Exchange hash")
    assert "FileScan text" in single_line_plan and "FileScan text" in multiline_plan
    assert not re.search(r"ExistingRDD.*value", single_line_plan + multiline_plan)


def test_ndjson_file_scan_matches_table_scan(spark, sample_dir, tmp_path):
    (lines_df,) = read_tables(spark, sample_dir, "json_lines")
    for file_id, file_lines in itertools.groupby(
        sorted(lines_df.collect()), key=lambda line: line.file_id
    ):
        (tmp_path / f"{file_id}.json").write_text(
            "".join(f"{line.payload}\n" for line in file_lines)
        )
    raw_df = records.read_json_lines(spark, [str(tmp_path)]).withColumn(
        "payload", col("payload").cast("string")
    )
    parsed_df = json_lines.parse_json_lines(raw_df, reading.EMPLOYEE_JSON_FIELDS)
    assert_rows_equal(
        parsed_df.drop("file_id"),
        reading.scan_ndjson(spark, sample_dir).drop("file_id"),
    )


def test_json_line_numbers_are_preserved_across_blocks(spark, tmp_path):
    lines = [
        b"" if line_no % 7 == 0 else b'{"n": "%d' % line_no for line_no in range(1, 200)
    ]
    (tmp_path / "lines.json").write_bytes(b"\r\n".join(lines))
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert_rows_equal(
            records.read_json_lines(spark, [str(tmp_path)]).drop("file_id"),
            enumerate(lines, start=1),
        )


def test_every_data_record_is_parsed_or_reported_as_unreadable(spark, odd_dir):
    (records_df,) = read_tables(spark, odd_dir, "csv_records")
    fields_df, unreadable_df = csv_files.scan(records_df)
    key_columns = ["file_id", "record_no"]
    assert_rows_equal(
        fields_df.select(key_columns).distinct().union(unreadable_df[key_columns]),
        records_df.filter("record_no > 0").select(key_columns),
    )
    assert {row.reason for row in unreadable_df.collect()} == {
        "no_header",
        "malformed",
        "field_count",
    }


def test_read_delivery_reads_supported_formats_and_rejects_others(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,the.note\r\n007,NA\r\n2," x ""y"", z\nw"\r\n')
    (tmp_path / "a.json").write_text('{"id": 1, "tags": ["x"]}\n\n{"id": 2}\n')
    assert_rows_equal(
        files.read_delivery(spark, str(tmp_path / "a.csv"), "csv"),
        [("007", None), ("2", ' x "y", z\nw')],
    )
    assert_rows_equal(
        files.read_delivery(spark, str(tmp_path / "a.json"), "json"),
        [(1, ["x"]), (2, None)],
    )
    with pytest.raises(ValueError, match="unsupported file format"):
        files.read_delivery(spark, str(tmp_path), "xlsx")


def test_staff_sheet_round_trips_through_csv(spark, data_dir):
    expected_sql = f"""SELECT DISTINCT {expand_template("nullif(@, '') AS @", STAFF_COLUMNS)} FROM staff_sheet"""
    assert_matches_sql(
        reading.sink_cleaned_csv(spark, data_dir), data_dir, expected_sql
    )


def test_archive_matches_source_sizes_and_checksums(spark, data_dir):
    files_df, *content_dfs = read_tables(
        spark, data_dir, "landing_files", "csv_records", "json_lines"
    )
    payloads_by_file = defaultdict(list)
    for file_id, _, payload in itertools.chain(*[df.collect() for df in content_dfs]):
        payloads_by_file[file_id].append(
            payload.encode() if isinstance(payload, str) else payload
        )
    expected = [
        (
            file.file_id,
            f"arc/{file.object_key[4:]}",
            len(payloads),
            sum(map(len, payloads)),
            sum(map(zlib.crc32, payloads)),
        )
        for file in files_df.collect()
        if (payloads := payloads_by_file[file.file_id])
    ]
    assert_rows_equal(arrivals.archive_batch(spark, data_dir), expected)
