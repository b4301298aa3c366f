"""Detect anomalous files by comparing them with their feed's historical baseline.

Each file metric is compared with its mean and standard deviation over the feed's files from prior days, so results have
no look-ahead and do not change when later files arrive. History is pre-aggregated by day, which limits the window to
one row per day even for high-volume feeds.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    cos,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    minute,
    posexplode_outer,
    sin,
    sqrt,
    try_divide,
    when,
)

from quayload.functions.literals import NUMBER
from quayload.operators import csv_files
from quayload.operators.skew import join_skew_aware
from quayload.session import materialize

# Flag a file at or above this many standard deviations, once its feed has the minimum number of baseline files.
ANOMALY_THRESHOLD = 4.0
MIN_BASELINE_FILES = 8


class Metric(NamedTuple):
    """A metric's columns and its standard deviation floor, which tolerates small variations in a stable feed."""

    coordinates: tuple[str, ...]
    min_spread: float


METRICS = {
    "size": Metric(("log_size",), 0.25),
    "time_of_day": Metric(("clock_x", "clock_y"), 0.15),
    "records": Metric(("log_records",), 0.25),
    "columns": Metric(("width",), 0.1),
    "unreadable_records": Metric(("unreadable_share",), 0.02),
    "missing_values": Metric(("missing_share",), 0.02),
    "numeric_values": Metric(("numeric_share",), 0.02),
}

_FEED_DAY_KEYS = ["table_name", "file_format", "day"]


def compute_file_metrics(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Compute the ``METRICS`` columns for each file. Content metrics are null unless the file is a readable CSV."""
    value = col("value")
    is_first_field = coalesce(col("position") == 0, lit(True))
    fields_df = csv_files.with_fields(records_df.filter(~csv_files.is_header())).select(
        "file_id",
        col("width").alias("record_width"),
        posexplode_outer("fields").alias("position", "value"),
    )
    width_counts_df = fields_df.groupBy("file_id", "record_width").agg(
        count_if(is_first_field).alias("records"),
        count_if(~value.rlike(r"\S")).alias("missing"),
        count_if(value.rlike(NUMBER)).alias("numeric"),
    )

    def sum_readable(name: str) -> Column:
        return F.sum(when(col("record_width") == col("width"), col(name)).otherwise(0))

    cell_count = sum_readable("records") * col("width")
    content_metrics_df = (
        csv_files.extract_headers(records_df)
        .join(width_counts_df, "file_id", "left")
        .groupBy("file_id", "width")
        .agg(
            log1p(coalesce(F.sum("records"), lit(0))).alias("log_records"),
            (1 - try_divide(sum_readable("records"), F.sum("records"))).alias(
                "unreadable_share"
            ),
            try_divide(sum_readable("missing"), cell_count).alias("missing_share"),
            try_divide(sum_readable("numeric"), cell_count).alias("numeric_share"),
        )
    )
    # Use a cyclical encoding for the time of day so that 23:50 is close to 00:10.
    angle = (hour("last_modified") * 60 + minute("last_modified")) * (
        2 * math.pi / (24 * 60)
    )
    return files_df.withColumns(
        {"log_size": log1p("size_bytes"), "clock_x": cos(angle), "clock_y": sin(angle)}
    ).join(content_metrics_df, "file_id", "left")


def score_files(
    metrics_df: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    min_baseline_files: int = MIN_BASELINE_FILES,
) -> DataFrame:
    """Return each file's largest deviation as ``anomaly_score`` and the metrics reaching ``threshold`` as ``reasons``.

    Feeds are identified by ``table_name`` and ``file_format``. The score is null until there are enough baseline files.
    """
    metrics_df = materialize(
        metrics_df.withColumn("day", col("last_modified").cast("date"))
    )
    agg_exprs = {"earlier_files": F.count("*")}
    for name in (name for metric in METRICS.values() for name in metric.coordinates):
        value = col(name).cast("double")
        agg_exprs |= {
            f"n_{name}": F.count(value),
            f"sum_{name}": F.sum(value),
            f"squares_{name}": F.sum(value * value),
        }
    prior_days_window = (
        Window.partitionBy(*_FEED_DAY_KEYS[:2])
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baselines_df = (
        metrics_df.groupBy(*_FEED_DAY_KEYS)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            *_FEED_DAY_KEYS,
            *[F.sum(name).over(prior_days_window).alias(name) for name in agg_exprs],
        )
    )

    deviations = {
        name: _deviation(metric, min_baseline_files) for name, metric in METRICS.items()
    }
    score = greatest(*deviations)
    return (
        join_skew_aware(metrics_df, baselines_df, _FEED_DAY_KEYS)
        .withColumns(deviations)
        .select(
            "file_id",
            "table_name",
            "file_format",
            "last_modified",
            coalesce("earlier_files", lit(0)).alias("earlier_files"),
            score.alias("anomaly_score"),
            coalesce(score >= threshold, lit(False)).alias("is_anomaly"),
            concat_ws(
                ",", *[when(col(name) >= threshold, name) for name in deviations]
            ).alias("reasons"),
        )
    )


def _deviation(metric: Metric, min_baseline_files: int) -> Column:
    """Return the distance from the baseline mean, divided by the baseline's root-mean-square deviation."""
    count = col(f"n_{metric.coordinates[0]}")
    means = {name: col(f"sum_{name}") / count for name in metric.coordinates}
    distance = sqrt(sum((col(name) - mean) ** 2 for name, mean in means.items()))
    variance = sum(
        col(f"squares_{name}") / count - mean**2 for name, mean in means.items()
    )
    stddev = sqrt(greatest(variance, lit(metric.min_spread**2)))
    return when(count >= max(min_baseline_files, 1), F.round(distance / stddev, 3))
