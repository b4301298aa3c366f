"""Built-in jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries that the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "arrivals",
    "reading",
    "schemas",
    "profiles",
    "quality",
    "history",
)


def get_all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
