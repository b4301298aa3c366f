"""Spark session configuration and helpers for checkpointing, caching and running jobs concurrently."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, and casting a wide table generates such methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_log = logging.getLogger(__name__)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("quayload").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="quayload-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder, and log it so the output can be located."""
    folder = f"{get_shared_folder(spark)}/quayload/{name}-{uuid.uuid4().hex}"
    _log.info("%s goes to %s", name, folder)
    return folder


def create_single_row_df(spark: SparkSession, *values: Column) -> DataFrame:
    """Create a single-row DataFrame of literals. Unlike ``createDataFrame`` on a list, this needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(*values)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema)
    return create_single_row_df(
        spark, *[lit(None).cast(field.dataType).alias(field.name) for field in fields]
    ).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` and collect numeric or string ``aggregates`` as observed metrics, avoiding an extra job."""
    observed_df = rows.observe(
        "measures",
        *[expr.alias(f"value{index}") for index, expr in enumerate(aggregates)],
    )
    checkpointed_df = materialize(observed_df)
    # An Observation would wait for a listener event, which a busy application may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().get("measures")
    if metrics.isEmpty():
        return checkpointed_df, list(checkpointed_df.agg(*aggregates).first())
    return checkpointed_df, [
        metrics.get().get(index) for index in range(len(aggregates))
    ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes and unpersist on exit. Lost partitions are recomputed."""
    with _use_active_session(rows.sparkSession):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently to improve cluster utilization. All finish before any error is raised."""
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def _use_active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily set ``spark`` as the current thread's active session.

    A new thread has no active session, so ``persist`` would register its plan with the default configuration. Plans
    that depend on session configuration, such as JSON parsing, would then miss the cache and be recomputed by every
    query.
    """
    session_class = spark._jvm.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        if previous_session.isDefined():
            session_class.setActiveSession(previous_session.get())
        else:
            session_class.clearActiveSession()
