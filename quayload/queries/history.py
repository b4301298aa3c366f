"""SCD Type 2 queries: merges, merge previews, point-in-time reads and history repair."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, trunc

from quayload.functions.literals import timestamp_literal
from quayload.operators import history_reads, history_upkeep, merge_preview, scd2
from quayload.operators.as_of_join import as_of_join
from quayload.operators.scd2 import HistoryColumns, HistorySpec
from quayload.plans import history
from quayload.queries.employees import (
    EMPLOYEE_HISTORY_SPEC,
    LOAD_TIME,
    cast_valid_to_as_string,
)
from quayload.session import new_work_folder
from quayload.sources.stored import HistoryTable
from quayload.sources.tables import read_table, read_tables

SNAPSHOT_TIME = "2023-07-01 00:00:00"
REPORT_MONTHS = (datetime.date(2019, 1, 1), datetime.date(2024, 3, 1))

ORDER_STATUS_HISTORY = HistorySpec(
    keys=("o_custkey",),
    tracked=("o_orderstatus", "o_orderpriority"),
    order_by=("o_orderdate", "o_orderkey"),
)
LINE_STATUS_HISTORY = HistorySpec(
    keys=("l_orderkey", "l_linenumber"),
    tracked=("l_returnflag", "l_linestatus"),
    order_by=("l_shipdate",),
    history=HistoryColumns(
        "start_ts", "end_ts", "is_active", end_of_time="2199-12-31 23:59:59"
    ),
)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged batch to the latest row per employee, with each employee's staged row count."""
    return scd2.deduplicate_batch(
        read_table(spark, data_dir, "employee_staging"),
        EMPLOYEE_HISTORY_SPEC,
        count_as="staged_rows",
    )


def scd2_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch into the employee history and return the persisted table."""
    target, staged = _read_history_and_staging(spark, data_dir)
    table = HistoryTable(spark, new_work_folder(spark, "employees"))
    history.merge_batch(
        table,
        staged,
        EMPLOYEE_HISTORY_SPEC,
        timestamp_literal(LOAD_TIME),
        initial=target,
    )
    return cast_valid_to_as_string(table.read())


def scd2_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee history after only the merge's expire step, which closes changed versions."""
    return cast_valid_to_as_string(
        scd2.expire(
            *_read_history_and_staging(spark, data_dir),
            EMPLOYEE_HISTORY_SPEC,
            timestamp_literal(LOAD_TIME),
        )
    )


def scd2_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee history after only the merge's insert step, which appends new versions."""
    return cast_valid_to_as_string(
        scd2.insert(
            *_read_history_and_staging(spark, data_dir),
            EMPLOYEE_HISTORY_SPEC,
            timestamp_literal(LOAD_TIME),
        )
    )


def scd2_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer table, then add SCD2 columns with every row marked as current."""
    table = HistoryTable(spark, new_work_folder(spark, "customer"))
    table.replace(read_table(spark, data_dir, "customer"))
    history.add_history_columns(table, timestamp_literal(LOAD_TIME))
    return cast_valid_to_as_string(table.read())


def scd2_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows of the employee history."""
    return scd2.current_rows(read_table(spark, data_dir, "employee_history")).drop(
        "valid_to", "is_current"
    )


def scd2_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions the staged batch would expire, with a change flag per tracked column."""
    changed = merge_preview.get_changed_rows(
        *_read_history_and_staging(spark, data_dir), EMPLOYEE_HISTORY_SPEC
    )
    return changed.drop("valid_to", "is_current")


def scd2_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions the staged batch would insert, with the reason for each."""
    return merge_preview.get_new_versions(
        *_read_history_and_staging(spark, data_dir), EMPLOYEE_HISTORY_SPEC
    )


def scd2_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose current version would be replaced by a staged row with an earlier effective date."""
    return merge_preview.find_stale_overwrites(
        *_read_history_and_staging(spark, data_dir), EMPLOYEE_HISTORY_SPEC, "eff_date"
    )


def scd2_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and keys by load outcome for each employee delivery."""
    return merge_preview.audit_loads(
        read_table(spark, data_dir, "employee_feed"),
        EMPLOYEE_HISTORY_SPEC,
        "delivered_at",
    )


def scd2_order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's order status and priority history from yearly batches of orders."""
    orders = read_table(spark, data_dir, "orders")
    return cast_valid_to_as_string(
        _backfill_yearly(orders, ORDER_STATUS_HISTORY, "o_orderdate")
    )


def scd2_composite_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill line item status history from yearly batches, using a composite key and custom SCD2 columns."""
    return _backfill_yearly(
        read_table(spark, data_dir, "lineitem"), LINE_STATUS_HISTORY, "l_shipdate"
    )


def scd2_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee snapshot as of ``SNAPSHOT_TIME``."""
    employee_history = read_table(spark, data_dir, "employee_history")
    return history_reads.snapshot_as_of(
        employee_history, EMPLOYEE_HISTORY_SPEC, timestamp_literal(SNAPSHOT_TIME)
    )


def scd2_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payslip to the employee's department and salary as of the payment time."""
    payslips, employee_history = read_tables(
        spark, data_dir, "payslips", "employee_history"
    )
    facts = payslips.select("payslip_id", "employee_id", "paid_at", "gross_pay")
    return as_of_join(
        facts,
        employee_history,
        EMPLOYEE_HISTORY_SPEC,
        at="paid_at",
        attributes=["department", "salary"],
    )


def scd2_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an attribute-level change log with old and new values from the employee history."""
    return history_reads.build_change_log(
        read_table(spark, data_dir, "employee_history"), EMPLOYEE_HISTORY_SPEC
    )


def scd2_monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and total salary per department at each month start in the ``REPORT_MONTHS`` range."""
    employee_history = read_table(spark, data_dir, "employee_history").withColumn(
        "salary", col("salary").cast("decimal(19,0)")
    )
    return history_reads.monthly_totals(
        employee_history, EMPLOYEE_HISTORY_SPEC, "department", "salary", *REPORT_MONTHS
    ).select(
        "month_start",
        "department",
        col("key_count").alias("headcount"),
        col("total").cast("decimal(38,0)").alias("total_salary"),
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with SCD2 integrity violations, with a count per violation type."""
    return history_upkeep.audit_integrity(
        read_table(spark, data_dir, "employee_history"), EMPLOYEE_HISTORY_SPEC
    ).select(
        "employee_id",
        "undated_rows",
        "current_rows",
        "flag_conflicts",
        "empty_intervals",
        "gap_count",
        "overlap_count",
    )


def scd2_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a repaired history with contiguous validity intervals and one current version per employee."""
    table = HistoryTable(spark, new_work_folder(spark, "employees"))
    history.write_repaired(
        table, read_table(spark, data_dir, "employee_history"), EMPLOYEE_HISTORY_SPEC
    )
    return cast_valid_to_as_string(table.read())


def scd2_effective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated employee history from all deliveries at once."""
    feed = read_table(spark, data_dir, "employee_feed")
    return history_upkeep.build_effective_history(
        feed, EMPLOYEE_HISTORY_SPEC, effective="eff_date", delivery="delivered_at"
    )


def _read_history_and_staging(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "employee_history", "employee_staging")


def _backfill_yearly(df: DataFrame, spec: HistorySpec, date_col: str) -> DataFrame:
    table = HistoryTable(
        df.sparkSession,
        new_work_folder(df.sparkSession, "history"),
        spec.history.is_current,
    )
    source = df.select(*spec.keys, *spec.tracked, *spec.order_by)
    history.backfill(table, source, spec, loaded_at=_start_of_next_year(col(date_col)))
    return table.read()


def _start_of_next_year(timestamp: Column) -> Column:
    return add_months(trunc(timestamp.cast("date"), "year"), 12).cast("timestamp_ntz")
