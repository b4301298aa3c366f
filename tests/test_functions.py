"""Tests for column expressions. All text is synthetic, including the deliberately corrupted bytes."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct, lit, parse_json, struct
from pyspark.sql.types import DataType

from quayload.functions import (
    csv_text,
    json_text,
    literals,
    names,
    object_keys,
    text,
    values,
)
from tests import brute_force
from tests.helpers import settings


def evaluate(spark, func, inputs, input_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {input_type}")
    return [row[0] for row in df.select(func(col("value"))).collect()]


def generate_all_sequences(alphabet, max_length):
    return [
        sequence
        for length in range(max_length + 1)
        for sequence in itertools.product(alphabet, repeat=length)
    ]


def test_decode_utf8_replaces_each_invalid_byte_with_question_mark(spark):
    boundary_bytes = (
        b"\x41\x80\x8f\x90\x9f\xa0\xbd\xbf\xc1\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5"
    )
    payloads = [
        bytes(sequence) for sequence in generate_all_sequences(boundary_bytes, 4)
    ]
    assert evaluate(spark, text.decode_utf8, payloads, "binary") == list(
        map(brute_force.decode, payloads)
    )


def test_long_values_do_not_overflow_regex_stack(spark):
    body = 'é""x' * 200_000
    assert evaluate(
        spark, text.decode_utf8, [body.encode() + b"\xff" + body.encode()], "binary"
    ) == [f"{body}?{body}"]
    assert evaluate(spark, csv_text.split_record, [f'"{body}",1', f'"{body}']) == [
        [body.replace('""', '"'), "1"],
        None,
    ]


def test_cleanse_trims_only_trailing_ascii_whitespace(spark):
    cases = {
        None: None,
        "": None,
        " \t\n\x0b\f\r": None,
        " a \t": " a",
        "NA": "NA",
        "a\xa0": "a\xa0",
    }
    cases["a \N{LINE SEPARATOR}"] = "a \N{LINE SEPARATOR}"
    assert evaluate(spark, text.cleanse, cases) == list(cases.values())
    assert evaluate(
        spark, lambda value: text.trim_blanks(text.blank_to_null(value)), cases
    ) == list(cases.values())


def test_split_record_matches_reference_parser_on_all_short_records(spark):
    records = ["".join(chars) for chars in generate_all_sequences('a,"\n\r', 6)]
    assert evaluate(spark, csv_text.split_record, records) == list(
        map(brute_force.split_record, records)
    )


@given(
    st.lists(
        st.lists(st.text(st.sampled_from('a ,"\r\n\\é\U0001f600')), min_size=1),
        min_size=30,
    )
)
@examples(max_examples=5, deadline=None, database=None)
def test_csv_records_round_trip(spark, records):
    def round_trip(fields):
        return csv_text.split_record(csv_text.render_record(fields))

    assert evaluate(spark, round_trip, records, "array<string>") == records


@pytest.mark.parametrize(
    ("sql_type", "accepted", "refused"),
    [
        (
            "boolean",
            {"true": True, "FALSE": False},
            ["y", "1", "t", " true", "fal\u017fe"],
        ),
        (
            "bigint",
            {"+007": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1},
            ["9223372036854775808", "1.0", " 1", "1\n", "\u0661", "-"],
        ),
        (
            "decimal(5,2)",
            {"-001.5": Decimal("-1.5"), "999": Decimal(999)},
            ["1.239", "1.230", "1000", "1e1", ".5", "5."],
        ),
        ("decimal(38,0)", {"9" * 38: Decimal("9" * 38)}, ["9" * 39, "1.0"]),
        (
            "double",
            {"1e-3": 0.001, "-2.5E+1": -25.0, "1e999": float("inf")},
            ["1d", "NaN", "Infinity", "0x1p1", "1e"],
        ),
        (
            "date",
            {
                "2024-02-29": dt.date(2024, 2, 29),
                "01-02-2024": dt.date(2024, 2, 1),
                "0001-01-01": dt.date.min,
            },
            [
                "2024",
                "2024-1-1",
                "31-02-2024",
                "1900-02-29",
                "0000-01-01",
                "2024-01-01 00:00:00",
            ],
        ),
        (
            "timestamp_ntz",
            {
                "2024-01-02": dt.datetime(2024, 1, 2),
                "2024-03-10T02:30:00.1234569": dt.datetime(
                    2024, 3, 10, 2, 30, 0, 123456
                ),
            },
            [
                "02-01-2024",
                "2024-01-02 24:00:00",
                "2024-01-02 10:00",
                "2024-01-02T10:00:00Z",
                "2024-01-02 10:00:60",
            ],
        ),
    ],
)
def test_parse_as_is_strict_and_ignores_session_time_zone(
    spark, sql_type, accepted, refused
):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed = evaluate(
            spark,
            lambda value: literals.parse_as(value, DataType.fromDDL(sql_type)),
            [*accepted, *refused],
        )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_parse_object_requires_single_complete_json_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\r', '{"a": "]"}']
    invalid = [
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a":',
    ]
    is_object = evaluate(
        spark,
        lambda line: json_text.parse_object(line, spark).isNotNull(),
        valid + invalid,
    )
    assert is_object == [True] * len(valid) + [False] * len(invalid)


def test_json_type_is_inferred_from_literal_syntax(spark):
    cases = {
        "7": "bigint",
        "7.0": "double",
        "7e0": "double",
        str(2**63): "double",
        '"7"': "string",
        "true": "boolean",
    }
    cases |= {"[]": "array", "{}": "struct", "null": None}
    types = evaluate(spark, lambda value: json_text.json_type(parse_json(value)), cases)
    assert types == list(cases.values())


def test_safe_names_resolves_collisions(spark):
    headers = [
        list(header)
        for header in generate_all_sequences(["a", "A_2", "a 2 2", "", "col_2"], 4)
    ]
    headers += [
        [
            "Employee ID",
            "baseSalary",
            "Rate (%)",
            "Eff-Date",
            "eff date",
            "2FA",
            "???",
            "Équipe",
            "Km",
            "aBC",
        ]
    ]
    assert evaluate(spark, names.safe_names, headers, "array<string>") == list(
        map(brute_force.safe_names, headers)
    )


def test_safe_names_avoids_reserved_names(spark):
    actual = evaluate(
        spark,
        lambda header: names.safe_names(header, ["valid_to"]),
        [["Valid To", "x"]],
        "array<string>",
    )
    assert actual == [["valid_to_2", "x"]]


def test_parses_object_keys_with_custom_layout(spark):
    layout = object_keys.KeyLayout(landing_prefix="inbox/", archive_prefix="kept/")

    def parse_key(key):
        return struct(
            object_keys.extension(key),
            object_keys.file_format(key),
            layout.table_name(key),
            layout.archive_key(key),
        )

    assert evaluate(
        spark,
        parse_key,
        ["inbox/hr/staff.02.JSON", "inbox/.csv", "inbox/v1.2/notes", "inbox/a.csv.gz"],
    ) == [
        (".json", "json", "hr/staff", "kept/hr/staff.02.JSON"),
        ("", "csv", "", "kept/.csv"),
        ("", None, "v1", "kept/v1.2/notes"),
        (".gz", None, "a", "kept/a.csv.gz"),
    ]


def test_safe_hash_avoids_delimiter_and_null_collisions(spark):
    df = spark.createDataFrame(
        [("a||b", "c"), ("a", "b||c"), ("a", None), (None, "a"), ("-", "a")],
        "x string, y string",
    )
    counts_df = df.agg(
        count_distinct(values.plain_hash(["x", "y"])),
        count_distinct(values.safe_hash(["x", "y"])),
    )
    assert counts_df.first() == (2, 5)


def test_rounded_ratio_rounds_half_to_even(spark):
    ratios = evaluate(
        spark,
        lambda value: values.rounded_ratio(value, lit(2000)),
        [1, 3, 125, 1001, 1003],
        "bigint",
    )
    assert ratios == [0.0, 0.002, 0.062, 0.5, 0.502]
