"""Exact column profiles.

All statistics that need distinct values build on ``compute_value_counts``: one scan and one pre-aggregated shuffle,
regardless of column count. Quartiles come from cumulative counts. For a large column, only the slices around the
quartiles are sorted, and no task holds the entire column, as Spark's ``percentile`` would require.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from quayload.functions.values import (
    column,
    to_comparable,
    finite_or_null,
    rounded_ratio,
)
from quayload.operators.duplicates import COPY_COUNT
from quayload.operators.skew import SkewAwareWindow
from quayload.session import materialize, create_single_row_df

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
NUMERIC_SUMMARY = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def get_numeric_columns(schema: StructType) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the integer, decimal and floating-point columns."""
    return df.select(*map(column, get_numeric_columns(df.schema)))


def shape(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def aggregate_each_column(
    df: DataFrame,
    build_aggregates: Callable[[StructField], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column and ``by`` group, with the aggregates ``build_aggregates`` defines for that column.

    Runs in a single pass and shuffles only aggregates. Each aggregate must have the same type for all columns.
    """

    def build_stats_struct(field: StructField) -> Column:
        stats = {"column_name": lit(field.name), **build_aggregates(field)}
        return struct(*[expr.alias(name) for name, expr in stats.items()])

    column_stats = [
        build_stats_struct(field) for field in df.schema if field.name not in by
    ]
    return (
        df.groupBy(*by)
        .agg(array(*column_stats).alias("_columns"))
        .select(*by, inline("_columns"))
    )


def compute_missing_shares(df: DataFrame) -> DataFrame:
    """Return each column's ``missing_count`` and its ``missing_share``, rounded to three decimals."""
    counts_df = aggregate_each_column(df, presence)
    return counts_df.withColumn(
        "missing_share", rounded_ratio(col("missing_count"), col("row_count"))
    )


def presence(field: StructField) -> dict[str, Column]:
    """Return the ``row_count`` and ``missing_count`` aggregate expressions for a column."""
    return {
        "row_count": F.count("*"),
        "missing_count": count_if(to_comparable(field).isNull()),
    }


def compute_value_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``by`` group, column and distinct value, treating all missing values as one value.

    Each value is represented only by ``is_missing`` and, if it is a finite number, ``number``. ``input_rows`` counts
    the rows with that value. ``occurrences`` is the same count, weighted by ``COPY_COUNT`` if ``df`` has that column.
    """
    column_names = list(
        columns or [name for name in df.columns if name not in (*by, COPY_COUNT)]
    )
    values_df = df.select(
        *by,
        struct(
            *[
                to_comparable(df.schema[name]).alias(f"_{index}")
                for index, name in enumerate(column_names)
            ]
        ).alias("_row"),
        (col(COPY_COUNT) if COPY_COUNT in df.columns else lit(1)).alias(COPY_COUNT),
    )
    fields = values_df.schema["_row"].dataType.fields

    # Unpivot into one slot column per data type, which preserves types and keeps rows narrow for wide tables.
    slots = {
        data_type: f"_slot{index}"
        for index, data_type in enumerate(dict.fromkeys(f.dataType for f in fields))
    }
    null_slots = {
        slot: lit(None).cast(data_type).alias(slot) for data_type, slot in slots.items()
    }
    cells = []
    for index, field in enumerate(fields):
        slot = slots[field.dataType]
        slot_values = {**null_slots, slot: col(f"_row.{field.name}").alias(slot)}
        cells.append(struct(lit(index).alias("_index"), *slot_values.values()))

    numeric_values = [
        finite_or_null(col(slot))
        for data_type, slot in slots.items()
        if isinstance(data_type, NumericType)
    ]
    counts_df = (
        values_df.select(*by, COPY_COUNT, inline(array(*cells)))
        .groupBy(*by, "_index", *null_slots)
        .agg(F.sum(COPY_COUNT).alias("occurrences"), F.count("*").alias("input_rows"))
        .select(
            *by,
            get(lit(column_names), "_index").alias("column_name"),
            F.expr(" AND ".join(f"{slot} IS NULL" for slot in null_slots)).alias(
                "is_missing"
            ),
            coalesce(*numeric_values, lit(None).cast("double")).alias("number"),
            "occurrences",
            "input_rows",
            lit(1).alias("n_values"),
        )
    )
    if by:
        return counts_df
    # Add zero-count placeholder rows so the columns of an empty table still appear in its profile.
    return counts_df.union(
        create_single_row_df(
            df.sparkSession,
            explode(lit(column_names)),
            *map(lit, (True, None, 0, 0, 0)),
        )
    )


def summarize_value_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Aggregate ``compute_value_counts`` output to ``row_count``, ``missing_count`` and ``distinct_count`` per column.

    ``cleaned_rows`` and ``cleaned_missing`` are the first two counts without ``COPY_COUNT`` weighting.
    """
    return counts_df.groupBy(*group_cols).agg(*_count_aggregates())


def describe_values(
    counts_df: DataFrame, group_cols: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Extend ``summarize_value_counts`` with ``numeric_count`` and ``NUMERIC_SUMMARY`` of each column's finite numbers.

    Uses the sample standard deviation and linearly interpolated quartiles.
    """
    counts_df = materialize(counts_df)
    number = col("number")
    weight = col("occurrences")
    numeric_df = counts_df.filter(number.isNotNull())
    window = SkewAwareWindow.measure(numeric_df, group_cols, ["number"])
    sum_exprs = {"count": weight, "sum": number * weight}
    ranked_df = window.with_sums(
        window.slice(numeric_df, is_materialized=True),
        sum_exprs,
        only_where=_contains_quartile_bound(),
    )

    # Corrected two-pass algorithm: residuals from an initial estimate of the mean cancel that estimate's error.
    mean_estimate = col("sum_total") / col("count_total")
    count = F.max("count_total")
    residual_sum = F.sum(weight * (number - mean_estimate))
    sum_of_squares = (
        F.sum(weight * (number - mean_estimate) * (number - mean_estimate))
        - residual_sum * residual_sum / count
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("count_so_far") > rank, number))

    def compute_quantile(probability: float) -> Column:
        rank = (col("count_total") - 1) * probability
        lower = get_value_at_rank(floor(rank))
        upper = get_value_at_rank(ceil(rank))
        return lower + (upper - lower) * ((count - 1) * probability % 1)

    return (
        ranked_df.unionByName(
            counts_df.filter(number.isNull()), allowMissingColumns=True
        )
        .groupBy(*group_cols)
        .agg(
            *_count_aggregates(),
            coalesce(count, lit(0)).alias("numeric_count"),
            (F.max(mean_estimate) + residual_sum / count).alias("mean_value"),
            when(
                count > 1, sqrt(greatest(sum_of_squares, lit(0.0)) / (count - 1))
            ).alias("std_value"),
            F.min(number).alias("min_value"),
            *[
                compute_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(number).alias("max_value"),
        )
    )


def profile(df: DataFrame) -> DataFrame:
    """Return a table's full profile, one row per column. ``numeric_count`` is null for non-numeric columns."""
    # Input with COPY_COUNT is computed rather than read from a stored table, so scan it only once.
    counts_df = (
        compute_value_counts(df)
        if COPY_COUNT in df.columns
        else _compute_value_counts_by_type(df)
    )
    is_numeric = col("column_name").isin(get_numeric_columns(df.schema))
    return describe_values(counts_df).withColumns(
        {
            "column_count": lit(len(set(df.columns) - {COPY_COUNT})),
            "missing_share": rounded_ratio(col("missing_count"), col("row_count")),
            "numeric_count": when(is_numeric, col("numeric_count")),
        }
    )


def profile_deliveries(
    df: DataFrame, delivery_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return counts and unrounded ``missing_share`` per delivery and column, alongside the previous delivery's."""
    delivery_window = Window.partitionBy("column_name").orderBy(delivery_col)
    return (
        summarize_value_counts(
            compute_value_counts(df, columns, by=[delivery_col]),
            [delivery_col, "column_name"],
        )
        .withColumn("missing_share", col("missing_count") / col("row_count"))
        .withColumns(
            {
                f"previous_{name}": lag(name).over(delivery_window)
                for name in ("missing_share", "distinct_count")
            }
        )
    )


def _compute_value_counts_by_type(df: DataFrame) -> DataFrame:
    """Run ``compute_value_counts`` separately per data type to keep the scanned and shuffled rows narrow.

    Only numeric values are needed individually downstream. Other values are rolled up and counted in ``n_values``.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("occurrences", "input_rows", "n_values")
    ]
    count_dfs = []
    for data_type, column_names in columns_by_type.items():
        counts_df = compute_value_counts(df, column_names)
        is_numeric = isinstance(data_type, NumericType)
        count_dfs.append(
            counts_df
            if is_numeric
            else counts_df.groupBy("column_name", "is_missing", "number").agg(
                *sum_exprs
            )
        )
    return reduce(DataFrame.unionByName, count_dfs)


def _contains_quartile_bound() -> Column:
    """Check whether a slice of sorted values contains the lower or upper interpolation bound of any quartile."""
    contains_bound = lit(False)
    for probability in QUARTILES.values():
        contains_bound |= ((col("count_total") - 1) * probability).between(
            col("count_before") - 1, col("count_so_far")
        )
    return contains_bound


def _count_aggregates() -> list[Column]:
    is_missing = col("is_missing")
    return [
        F.sum("occurrences").alias("row_count"),
        F.sum(when(is_missing, col("occurrences")).otherwise(0)).alias("missing_count"),
        F.sum(when(is_missing, 0).otherwise(col("n_values"))).alias("distinct_count"),
        F.sum("input_rows").alias("cleaned_rows"),
        F.sum(when(is_missing, col("input_rows")).otherwise(0)).alias(
            "cleaned_missing"
        ),
    ]
