"""Validate CSV files against their target table schemas, for all tables at once.

``files_df`` has ``file_id`` and ``table_name``. ``catalog_df`` has one row per declared column: ``table_name``,
``column_no``, ``column_name``, ``data_type`` and ``is_key``. Loads match fields to columns by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_arrays,
    map_keys,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from quayload.functions.literals import matches_declared_type
from quayload.functions.names import loose_name
from quayload.functions.text import cleanse
from quayload.functions.values import evaluate_once
from quayload.operators.csv_files import extract_headers, is_header, with_fields
from quayload.operators.skew import join_adaptive


def load_errors(
    files_df: DataFrame, records_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return data records that would fail to load, with ``payload``, the first ``reason`` and its lowest ``column_no``.

    Reasons are checked in this order: 'malformed', 'field_count', 'bad_value', 'null_key'.
    """
    schemas_df = _declared_columns(catalog_df)
    file_tables_df = files_df.join(schemas_df, "table_name", "left_semi").select(
        "file_id", "table_name"
    )
    parsed_df = with_fields(
        join_adaptive(
            join_adaptive(records_df.filter(~is_header()), file_tables_df, ["file_id"]),
            schemas_df,
            ["table_name"],
        )
    )

    def get_value(column_def: Column) -> Column:
        return get("fields", column_def["column_no"] - 1)

    def is_bad_value(column_def: Column) -> Column:
        return get_value(column_def).isNotNull() & ~matches_declared_type(
            get_value(column_def), column_def["data_type"]
        )

    def is_null_key(column_def: Column) -> Column:
        return (
            column_def["is_key"]
            & (column_def["column_no"] <= col("width"))
            & get_value(column_def).isNull()
        )

    def build_error(reason: str, column_no: Column) -> Column:
        return struct(lit(reason).alias("reason"), column_no.alias("column_no"))

    def get_first_error(reason: str, failed_columns: Column) -> Column:
        return get(
            transform(
                failed_columns,
                lambda column_def: build_error(reason, column_def["column_no"]),
            ),
            0,
        )

    null_column_no = lit(None).cast("int")
    first_error = coalesce(
        when(col("fields").isNull(), build_error("malformed", null_column_no)),
        when(
            col("width") != size("declared"), build_error("field_count", null_column_no)
        ),
        get_first_error("bad_value", F.filter("declared", is_bad_value)),
        get_first_error("null_key", F.filter("declared", is_null_key)),
    )
    return (
        parsed_df.withColumn("fields", transform("fields", cleanse))
        .withColumn("error", evaluate_once(first_error))
        .filter(col("error").isNotNull())
        .select("file_id", "record_no", "error.*", "payload")
    )


def detect_schema_drift(
    files_df: DataFrame, records_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Find positions where a header differs from its table schema: 'extra', 'missing', 'moved' or 'renamed'."""
    actual_name = get("found", col("column_no") - 1)
    expected_name = col("declared_name")
    drift = (
        when(expected_name.isNull(), "extra")
        .when(actual_name.isNull(), "missing")
        .when(actual_name == loose_name(expected_name), None)
        .when(array_contains("known", actual_name), "moved")
        .otherwise("renamed")
    )
    schemas_df = _declared_columns(catalog_df).select(
        "table_name",
        map_from_arrays("declared.column_no", "declared.column_name").alias("names"),
        transform("declared.column_name", loose_name).alias("known"),
    )
    return (
        extract_headers(records_df)
        .join(files_df.select("file_id", "table_name"), "file_id")
        .join(schemas_df, "table_name")
        .withColumn("found", transform("header", loose_name))
        .withColumn(
            "column_no",
            explode(array_union(sequence(lit(1), "width"), map_keys("names"))),
        )
        .withColumn("declared_name", try_element_at("names", "column_no"))
        .select("file_id", "column_no", drift.alias("drift"), "declared_name")
        .filter(col("drift").isNotNull())
    )


def _declared_columns(catalog_df: DataFrame) -> DataFrame:
    column_def = struct("column_no", "column_name", "data_type", "is_key")
    return catalog_df.groupBy("table_name").agg(
        sort_array(collect_list(column_def)).alias("declared")
    )
