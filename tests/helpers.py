"""Test helpers for order-independent comparison of results against Python rows or DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result_df`` has the same column names, non-nested column types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        assert result_df.columns == relation.columns
        for (name, spark_type), sql_type in zip(
            result_df.dtypes, relation.types, strict=True
        ):
            if "<" not in spark_type:
                assert _DUCKDB_TYPES.get(spark_type, spark_type.upper()) == str(
                    sql_type
                ), name
        assert_rows_equal(result_df, relation.fetchall())


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(_plain, _rows(data)), key=_sort_key) for data in (result, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual_rows) == len(expected_rows)


def get_scan_types(df: DataFrame) -> list[str]:
    """Return the leaf node names of the optimized plan, such as ``InMemoryRelation`` for a cached DataFrame."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(index).nodeName() for index in range(leaves.size())]


def _rows(data: DataFrame | Iterable[Sequence]) -> Iterable[Sequence]:
    return data.collect() if isinstance(data, DataFrame) else data


def _plain(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(row: tuple) -> tuple[str, str]:
    floats = [f"{value:.6e}" for value in row if isinstance(value, float)]
    return repr([isinstance(value, float) or value for value in row]), repr(floats)


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return one == other or (
            len(one) == len(other) and all(map(_is_close, one, other))
        )
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
