"""Shared fixtures: the Spark session, sample tables, and settings that force skew handling on ordinary keys."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from quayload.operators.skew import BROADCAST_BYTES_SETTING, SLICE_ROWS_SETTING
from quayload.session import build_session
from quayload.sources.warehouse import Warehouse
from tests.helpers import settings
from tests.odd_tables import write_edge_case_tables

# Settings that make small test data use the query plans for small tables, large tables and large skewed tables.
PLAN_SETTINGS = {
    "small": {},
    "large": {BROADCAST_BYTES_SETTING: "0"},
    "hot": {BROADCAST_BYTES_SETTING: "0", SLICE_ROWS_SETTING: "3"},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    folder = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(folder, layouts=data_root / "sf0.001")
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on both the sample tables and the small edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=PLAN_SETTINGS)
def every_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with each configuration in ``PLAN_SETTINGS``."""
    with settings(spark, PLAN_SETTINGS[request.param]):
        yield


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes raw bytes, or a dict of columns as Parquet, and sets the file's modification time."""

    def write_file(name, content, at=dt.datetime(2024, 1, 1)):
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, bytes):
            path.write_bytes(content)
        else:
            pq.write_table(pa.table(content), path)
        os.utime(path, (at.replace(tzinfo=dt.UTC).timestamp(),) * 2)
        return str(path)

    return write_file
