"""Dry-run the merge of a staged batch into an SCD2 history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, struct, when

from quayload.operators.scd2 import (
    HistorySpec,
    current_rows,
    get_latest_per_key,
    deduplicate_batch,
)
from quayload.operators.skew import SkewAwareWindow, join_adaptive
from quayload.session import materialize


def get_changed_rows(
    target_df: DataFrame, staged_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the current versions the batch would close, with an ``<attribute>_changed`` flag per tracked column."""
    change_flags = {
        f"{name}_changed": ~col(name).eqNullSafe(col("_winner")[name])
        for name in spec.tracked
    }
    return (
        _get_changed_versions(target_df, staged_df, spec)
        .withColumns(change_flags)
        .drop("_winner")
    )


def get_new_versions(
    target_df: DataFrame, staged_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the deduplicated staged rows that would be inserted.

    ``reason`` is 'new', 'reopened' (the key exists but has no current version) or 'changed'.
    """
    latest_df = materialize(deduplicate_batch(staged_df, spec))
    is_current = col(spec.history.is_current).eqNullSafe(True)
    existing_keys_df = (
        _join_latest_staged(target_df.filter(spec.has_key), latest_df, spec)
        .groupBy(*spec.keys)
        .agg(
            bool_or(is_current).alias("_has_current"),
            bool_or(is_current & ~col("_differs")).alias("_is_held"),
        )
    )
    reason = (
        when(col("_has_current"), "changed")
        .when(~col("_has_current"), "reopened")
        .otherwise("new")
    )
    inserts_df = latest_df.join(existing_keys_df, list(spec.keys), "left").filter(
        "_is_held IS NOT TRUE"
    )
    return inserts_df.select(*staged_df.columns, reason.alias("reason"))


def find_stale_overwrites(
    target_df: DataFrame, staged_df: DataFrame, spec: HistorySpec, effective: str
) -> DataFrame:
    """Return keys whose latest staged row would replace a version with a later ``effective`` date, and the lag in days.

    A merge always applies the latest delivery, so a late-arriving row silently restores stale values.
    """
    staged_date_col = f"staged_{effective}"
    current_date_col = f"current_{effective}"
    return (
        _get_changed_versions(target_df, staged_df, spec)
        .withColumn(staged_date_col, col("_winner")[effective])
        .filter(col(effective) > col(staged_date_col))
        .groupBy(*spec.keys, staged_date_col)
        .agg(F.max(effective).alias(current_date_col))
        .withColumn("days_behind", datediff(current_date_col, staged_date_col))
    )


def audit_loads(
    deliveries_df: DataFrame, spec: HistorySpec, delivery: str
) -> DataFrame:
    """Reconcile row and key counts per ``delivery``, as if all were replayed in order into an empty history table."""
    records_df = deliveries_df.select(*spec.keys, delivery, *spec.precedence)
    window = SkewAwareWindow.measure(records_df, spec.keys, [delivery], ties_merge=True)
    sliced_df = window.slice(
        get_latest_per_key(
            records_df, [*spec.keys, delivery], spec.precedence, count_as="_rows"
        )
    )
    previous = col("_before")
    staged_count = col("_rows")
    counts_df = (
        window.with_previous(sliced_df, "_before", spec.attributes)
        .groupBy(delivery)
        .agg(
            F.sum(staged_count).alias("row_count"),
            F.sum(when(spec.has_key, 0).otherwise(staged_count)).alias("null_key_rows"),
            F.sum(when(spec.has_key, staged_count - 1).otherwise(0)).alias(
                "superseded_rows"
            ),
            count_if(spec.has_key & previous.isNull()).alias("new_keys"),
            count_if(spec.has_key & (previous != spec.attributes)).alias(
                "changed_keys"
            ),
            count_if(spec.has_key & (previous == spec.attributes)).alias(
                "unchanged_keys"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per delivery.
    existing_key_count = F.sum("new_keys").over(Window.orderBy(delivery)) - col(
        "new_keys"
    )
    return counts_df.withColumn(
        "absent_keys", existing_key_count - col("changed_keys") - col("unchanged_keys")
    )


def _get_changed_versions(
    target_df: DataFrame, staged_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return current versions that differ from their key's latest staged row, which is added as struct ``_winner``."""
    current_df = current_rows(target_df, spec.history).filter(spec.has_key)
    return (
        _join_latest_staged(
            current_df, materialize(deduplicate_batch(staged_df, spec)), spec
        )
        .filter("_differs")
        .drop("_differs")
    )


def _join_latest_staged(
    versions_df: DataFrame, latest_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Join versions to their key's latest staged row (``_winner``) and flag tracked changes in ``_differs``."""
    joined_df = join_adaptive(
        versions_df,
        latest_df.select(*spec.keys, struct("*").alias("_winner")),
        spec.keys,
    )
    staged_attributes = struct(
        *[col("_winner")[name].alias(name) for name in spec.tracked]
    )
    return joined_df.withColumn("_differs", staged_attributes != spec.attributes)
