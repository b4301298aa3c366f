"""Tests for schema inference, table creation, column type prediction and file anomaly detection."""

from __future__ import annotations

import datetime as dt
import os
import random
from dataclasses import replace
from itertools import groupby
from pathlib import Path

import pytest

from quayload.operators import arrivals, file_anomalies, learned_types
from quayload.queries import arrivals as arrival_jobs
from quayload.queries import schemas, schemas_sql
from quayload.queries.common_sql import CSV
from quayload.queries.employees import EMPLOYEES
from quayload.sources.tables import DECLARED_SCHEMAS, read_tables
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_rows_equal, settings


def test_headers_are_normalized_to_safe_column_names(spark, data_dir):
    normalized_df = schemas.normalize_column_names(spark, data_dir)
    assert_matches_sql(
        normalized_df.drop("column_name"),
        data_dir,
        f"WITH {CSV} SELECT * FROM header_columns",
    )
    for _, file_columns in groupby(
        sorted(normalized_df.collect()), key=lambda row: row.file_id
    ):
        _, _, raw_names, normalized_names = zip(*file_columns, strict=True)
        assert list(normalized_names) == brute_force.safe_names(raw_names)


def test_new_feeds_infer_types_and_keys_from_first_file(spark, data_dir):
    columns_df = schemas.create_typed_tables(spark, data_dir)
    assert_matches_sql(
        columns_df.drop("column_name"), data_dir, schemas_sql.NEW_FEED_TYPES_AND_KEYS
    )
    assert (
        columns_df.select("table_name", "column_name").distinct().count()
        == columns_df.count()
    )


def test_table_definition_is_saved_as_ddl_and_immutable(warehouse):
    warehouse.create_tables(EMPLOYEES)
    assert warehouse.create_tables(replace(EMPLOYEES, keys=("name",))) == EMPLOYEES
    ddl = Path(warehouse.root.removeprefix("file:"), "ddl", "employees.sql").read_text()
    assert ddl.count("CREATE TABLE IF NOT EXISTS") == 2
    assert "'primary_key' = 'employee_id,valid_from'" in ddl
    with pytest.raises(ValueError, match="belongs to the feed"):
        warehouse.create_tables(replace(EMPLOYEES, feed="Employees"))


def test_catalog_resolves_relative_root_to_same_location(
    spark, warehouse, odd_dir, tmp_path
):
    relative_warehouse = replace(
        warehouse, root=os.path.relpath(tmp_path / "ware house")
    )
    (history_df,) = read_tables(spark, odd_dir, "employee_history")
    relative_warehouse.target(EMPLOYEES.name).replace(history_df)
    assert_rows_equal(
        relative_warehouse.history(relative_warehouse.create_tables(EMPLOYEES).name),
        history_df,
    )


def test_type_predictions_are_accurate_on_held_out_files_and_deterministic(
    spark, sample_dir
):
    predictions_df = schemas.learned_column_types(spark, sample_dir)
    held_out_df = predictions_df.filter("split_name = 'test'")
    metrics = learned_types.accuracy(held_out_df, "declared_type").first()
    assert metrics.columns >= 50 and metrics.accuracy >= 0.9
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_rows_equal(
            schemas.learned_column_types(spark, sample_dir), predictions_df
        )


def test_model_predicts_string_for_zero_padded_numbers(spark):
    rows = [
        (
            file_id,
            record_no,
            (
                f"h{file_id}a,h{file_id}b".encode()
                if record_no == 0
                else b"%05d,%d" % (record_no, 10_000 + record_no)
            ),
        )
        for file_id in range(9)
        for record_no in range(5)
    ]
    columns_df = learned_types.extract_column_tokens(
        spark.createDataFrame(rows, DECLARED_SCHEMAS["csv_records"])
    )
    columns_df = columns_df.selectExpr(
        "*",
        "CASE WHEN file_id > 0 THEN if(column_no = 1, 'string', 'bigint') END AS label",
    )
    held_out_df = learned_types.ColumnTypeModel.fit(columns_df, "label").predict(
        columns_df.filter("file_id = 0")
    )
    assert_rows_equal(
        held_out_df.select("column_no", "predicted_type"),
        [(1, "string"), (2, "bigint")],
    )
    for training_df, expected_type in (
        (columns_df.filter("column_no = 1"), "string"),
        (columns_df.limit(0), None),
    ):
        predictions_df = learned_types.ColumnTypeModel.fit(
            training_df, "label"
        ).predict(columns_df)
        assert {row.predicted_type for row in predictions_df.collect()} == {
            expected_type
        }


def test_injected_anomalies_are_flagged_with_expected_reasons(spark):
    rng = random.Random(1)
    injected_anomalies = {
        30: ({"hour": 12}, "time_of_day"),
        31: ({"record_count": 900}, "size,records"),
        32: ({"header": b"n,text,more", "record": b"1,x,y"}, "columns,numeric_values"),
        33: ({"record": b"1,"}, "missing_values"),
        34: ({"record": b'1,"x'}, "unreadable_records"),
    }

    def generate_upload(
        file_id, hour=None, record_count=None, header=b"n,text", record=b"1,x"
    ):
        record_count = record_count or rng.randint(25, 35)
        uploaded_at = dt.datetime(
            2024,
            1,
            1 + min(file_id, 30),
            hour or rng.choice([23, 0]),
            rng.randrange(60),
        )
        records = [
            (file_id, record_no, payload)
            for record_no, payload in enumerate([header] + [record] * record_count)
        ]
        return (
            file_id,
            "main",
            f"raw/feed.{file_id}.csv",
            4 * record_count,
            None,
            uploaded_at,
        ), records

    files, contents = zip(
        *[
            generate_upload(file_id, **injected_anomalies.get(file_id, [{}])[0])
            for file_id in range(36)
        ],
        strict=True,
    )
    files = arrivals.with_table_and_format(
        spark.createDataFrame(list(files), DECLARED_SCHEMAS["landing_files"])
    )
    records_df = spark.createDataFrame(
        [row for content in contents for row in content],
        DECLARED_SCHEMAS["csv_records"],
    )
    scored_rows = file_anomalies.score_files(
        file_anomalies.compute_file_metrics(files, records_df)
    ).collect()
    assert {row.file_id: row.reasons for row in scored_rows if row.is_anomaly} == {
        file_id: reasons for file_id, (_, reasons) in injected_anomalies.items()
    }
    assert {row.file_id for row in scored_rows if row.anomaly_score is None} == set(
        range(file_anomalies.MIN_BASELINE_FILES)
    )


def test_every_upload_has_exactly_one_anomaly_result(spark, data_dir):
    scored_df = arrival_jobs.learned_file_anomalies(spark, data_dir)
    assert_matches_sql(
        scored_df.filter("is_anomaly IS NOT NULL").select("file_id"),
        data_dir,
        "SELECT file_id FROM landing_files",
    )
