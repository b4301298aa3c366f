"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql.functions import col

from quayload.functions.literals import timestamp_literal
from quayload.operators import profile, scd2
from quayload.operators.skew import BROADCAST_BYTES_SETTING
from quayload.queries import history, quality, reading, schemas
from quayload.queries.employees import EMPLOYEE_HISTORY_SPEC, EMPLOYEES, LOAD_TIME
from quayload.sources.tables import read_table, read_tables
from tests.helpers import settings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning a DataFrame's physical plan, with auto-broadcast disabled to simulate large tables."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield explain


def count_spark_jobs(spark, action):
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted")
    try:
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_filters_and_projections_are_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(is_current,true)" in plan_of(
        history.scd2_current_rows(spark, sample_dir)
    )
    assert "EqualTo(record_no,0)" in plan_of(
        schemas.normalize_column_names(spark, sample_dir)
    )
    assert "struct<l_orderkey:bigint,l_linenumber:int>" in plan_of(
        quality.check_primary_key(spark, sample_dir)
    )


def test_sample_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(reading.sample_rows(spark, sample_dir)),
    )


def test_infer_schema_splits_records_once_and_shuffles_only_counts(
    spark, sample_dir, plan_of
):
    _, map_side_plan = plan_of(schemas.infer_schema(spark, sample_dir)).split(
        "partial_count", 1
    )
    assert "Exchange" not in map_side_plan
    assert map_side_plan.count("regexp_extract_all") == 1


def test_json_lines_are_parsed_once_and_not_shuffled(spark, sample_dir, plan_of):
    plan = plan_of(reading.scan_ndjson(spark, sample_dir))
    assert (plan.count("parseJson"), plan.count("Exchange")) == (1, 0)


def test_upsert_broadcasts_small_batch_and_shuffles_large_batch_once(
    spark, sample_dir, plan_of
):
    def explain_upsert():
        target_df, staged_df = read_tables(
            spark, sample_dir, "employee_history", "employee_staging"
        )
        return plan_of(
            scd2.upsert(
                target_df,
                staged_df,
                EMPLOYEE_HISTORY_SPEC,
                timestamp_literal(LOAD_TIME),
            )
        )

    assert "BroadcastHashJoin" in explain_upsert()
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert explain_upsert().count("Exchange") == 1


def test_reading_current_versions_prunes_closed_partitions(
    spark, sample_dir, warehouse, plan_of
):
    target = warehouse.target(EMPLOYEES.name)
    target.replace(read_table(spark, sample_dir, "employee_history"))
    assert re.search(r"PartitionFilters: \[[^]]*= current", plan_of(target.current()))


def test_profile_job_count_is_independent_of_column_count(spark):
    def make_profile_action(num_columns):
        df = spark.range(100).select(
            *[
                (col("id") % (index + 2)).alias(f"c{index}")
                for index in range(num_columns)
            ]
        )
        return lambda: profile.profile(df).collect()

    assert count_spark_jobs(spark, make_profile_action(60)) == count_spark_jobs(
        spark, make_profile_action(2)
    )
