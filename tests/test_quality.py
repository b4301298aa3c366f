"""Tests for data quality checks, rules and candidate key discovery."""

from __future__ import annotations

import itertools
import random

import pytest

from quayload.operators import arrivals, csv_quality, feed_checks, quality
from quayload.operators.duplicates import as_comparable, count_copies
from quayload.operators.quality import Rule
from quayload.queries import quality as quality_jobs
from quayload.queries.common_sql import without_nan
from quayload.sources.tables import DECLARED_SCHEMAS, read_table
from tests.helpers import assert_rows_equal, connect_duckdb

# The email addresses are synthetic.
PEOPLE = [
    (1, "a@example.com", "NZ", 1.0, None),
    (2, "b@example.com", "NZ", 2.0, None),
    (3, "c@example.com", None, 3.0, None),
    (4, None, "NZ", 4.0, None),
    (5, "e@example.com", None, float("nan"), None),
]
PEOPLE_SCHEMA = "id bigint, email string, country string, score double, note string"


def find_minimal_keys_brute_force(rows, columns):
    rows, minimal_keys = list({repr(row): row for row in rows}.values()), []
    non_null_indices = [
        index
        for index in range(len(columns))
        if all(row[index] is not None for row in rows)
    ]
    for size in range(1, len(non_null_indices) + 1):
        for candidate in itertools.combinations(non_null_indices, size):
            is_minimal = not any(set(key) < set(candidate) for key in minimal_keys)
            if is_minimal and len(
                {tuple(row[index] for index in candidate) for row in rows}
            ) == len(rows):
                minimal_keys.append(candidate)
    return [tuple(columns[index] for index in key) for key in sorted(minimal_keys)]


@pytest.mark.parametrize(
    ("check", "failing"),
    [
        (quality.check_not_null, {"email", "country", "score", "note"}),
        (quality.check_unique, {"country", "note"}),
        (quality.check_constant, {"country"}),
        (quality.check_missing_threshold, {"country", "note"}),
        (lambda df: quality.check_missing_threshold(df, 0.4), {"note"}),
        (quality.check_duplicate_rows, set()),
    ],
)
def test_checks_flag_expected_columns_and_pass_on_empty_table(spark, check, failing):
    people_df = spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)
    assert {
        row.column_name for row in check(people_df).collect() if not row.passed
    } == failing
    assert {row.passed for row in check(people_df.limit(0)).collect()} == {True}


def test_duplicate_row_fails_unique_rule_but_preserves_candidate_key(spark):
    people_df = spark.createDataFrame([*PEOPLE, PEOPLE[0]], PEOPLE_SCHEMA)
    report_df = quality.build_quality_report(
        count_copies(as_comparable(people_df)),
        [Rule("id", "unique"), Rule("id", "not_null")],
    )
    assert_rows_equal(
        report_df.select(
            "column_name",
            "not_null_ok",
            "unique_ok",
            "failed",
            "duplicates_removed",
            "is_candidate_key",
        ),
        [
            ("id", True, False, True, 1, True),
            ("email", None, None, False, 1, False),
            ("country", None, None, True, 1, False),
            ("score", None, None, False, 1, False),
            ("note", None, None, True, 1, False),
        ],
    )


@pytest.mark.parametrize("rule", [Rule("age", "unique"), Rule("id", "in_range")])
def test_unknown_column_or_rule_raises(spark, rule):
    with pytest.raises(ValueError, match="unknown column or rule"):
        quality.count_violations(spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA), [rule])


def test_clean_files_is_idempotent(spark, odd_dir):
    cleaned_df, first_report_df = csv_quality.clean_files(
        read_table(spark, odd_dir, "csv_records")
    )
    _, second_report_df = csv_quality.clean_files(cleaned_df)
    assert first_report_df.filter("duplicates_removed > 0").count() > 0
    assert_rows_equal(
        second_report_df,
        first_report_df.selectExpr("file_id", "cleaned_rows", "0", "potential_keys"),
    )


def test_file_reports_flag_deviations_from_feed_baseline(spark):
    contents = [[b"Id,Note", b"1,a", b"2,a", b"3,b"]] * 4
    contents += [[b"Id,Note", b"1,", b"1,a", b"1,a", b'"2'], [b"Id,Note"], [b'"']]
    records = [
        (file_id, record_no, payload)
        for file_id, file in enumerate(contents)
        for record_no, payload in enumerate(file)
    ]
    files = [
        (file_id, "main", f"raw/notes.{file_id}.csv", 20, None, None)
        for file_id in range(len(contents))
    ]
    reports_df = feed_checks.build_file_reports(
        arrivals.with_table_and_format(
            spark.createDataFrame(files, DECLARED_SCHEMAS["landing_files"])
        ),
        spark.createDataFrame(records, DECLARED_SCHEMAS["csv_records"]),
    )
    expected_issues = (
        "Unreadable records: 1. Repeated rows: 1. Missing values where the feed has none: note. "
        "Repeated values where the feed has none: id. Constant: id, note. Too many missing values: note."
    )
    assert_rows_equal(
        reports_df.filter("file_id >= 3").select("passed", "report"),
        [
            (
                True,
                "raw/notes.3.csv has 20 bytes, 3 rows and 2 columns. Candidate keys: id.",
            ),
            (
                False,
                f"raw/notes.4.csv has 20 bytes, 3 rows and 2 columns. {expected_issues}",
            ),
            (True, "raw/notes.5.csv has 20 bytes, 0 rows and 2 columns."),
            (
                False,
                "raw/notes.6.csv has 20 bytes but no well-formed header. Unreadable records: 0.",
            ),
        ],
    )


def test_file_reports_match_automatic_checks(spark, data_dir):
    flag_exprs = [
        f"contains(report, '{label}:')"
        for label in ("Constant", "Too many missing values", "Repeated rows")
    ]
    checks_df = quality_jobs.check_files(spark, data_dir).join(
        read_table(spark, data_dir, "landing_files"), "file_id"
    )
    reports_df = quality_jobs.explain_file_quality(spark, data_dir)
    landed_df = read_table(spark, data_dir, "csv_records").join(
        read_table(spark, data_dir, "landing_files"), "file_id"
    )
    assert landed_df.join(reports_df, "file_id", "left_anti").isEmpty()
    assert_rows_equal(
        reports_df.filter("NOT contains(report, 'no well-formed header')").selectExpr(
            "file_id", *flag_exprs
        ),
        checks_df.selectExpr(
            "file_id",
            "constant_columns > 0",
            "sparse_columns > 0",
            "has_duplicate_rows",
        ),
    )


def test_payslip_composite_keys_match_brute_force(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        payslips = connection.sql(f"SELECT * FROM {without_nan('payslips')}")
        expected = find_minimal_keys_brute_force(
            payslips.fetchall(), payslips.columns[:-2]
        )
    assert_rows_equal(
        quality_jobs.discover_composite_keys(spark, data_dir),
        [(",".join(key), len(key)) for key in expected],
    )
