"""Data quality checks: user-defined not-null and uniqueness rules, plus automatic checks that run on every table.

Missing means null or NaN. Uniqueness checks treat all missing values as equal, so one passes and two fail.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from quayload.functions.values import all_not_null, column, to_comparable
from quayload.operators.duplicates import (
    COPY_COUNT,
    as_comparable,
    count_copies,
    dedup_stats,
)
from quayload.operators.keys import is_candidate_key
from quayload.operators.profile import (
    aggregate_each_column,
    summarize_value_counts,
    presence,
    profile,
    compute_value_counts,
)
from quayload.operators.skew import HotKeys
from quayload.session import materialize

NOT_NULL = "not_null"
UNIQUE = "unique"
RULE_NAMES = (NOT_NULL, UNIQUE)

# A column is too sparse when its fraction of missing values is strictly greater than this threshold.
MAX_MISSING_SHARE = 0.3


class Rule(NamedTuple):
    """A data quality rule from ``RULE_NAMES``, applied to one column."""

    column_name: str
    rule_name: str


def get_valid_rules(
    rule_table: DataFrame, tables: Mapping[str, Sequence[str]]
) -> dict[str, list[Rule]]:
    """Return each table's distinct rules that have an existing column and a known rule name (at most two per column)."""
    column_exists = lit(False)
    for table, columns in tables.items():
        column_exists |= (col("table_name") == table) & col("column_name").isin(
            list(columns)
        )
    valid_rules = rule_table.filter(column_exists & col("rule_name").isin(*RULE_NAMES))
    rules = {table: [] for table in tables}
    for table, column_name, rule_name in sorted(
        valid_rules.select("table_name", *Rule._fields).distinct().collect()
    ):
        rules[table].append(Rule(column_name, rule_name))
    return rules


def has_too_many_missing(threshold: float = MAX_MISSING_SHARE) -> Column:
    """Return whether a profile's unrounded ratio of ``missing_count`` to ``row_count`` exceeds ``threshold``."""
    return coalesce(try_divide("missing_count", "row_count") > threshold, lit(False))


def run_column_checks(
    rows: DataFrame, threshold: float = MAX_MISSING_SHARE
) -> DataFrame:
    """Compute row and missing counts, ``not_null_ok``, ``too_many_missing`` and ``is_constant`` for each column.

    ``rows`` may be a stream. The constant check compares min and max, so its state is two values per column.
    """

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = to_comparable(field)
        return {
            **presence(field),
            "is_constant": coalesce(F.min(value) == F.max(value), lit(False)),
        }

    return aggregate_each_column(rows, build_aggregates).select(
        "column_name",
        "row_count",
        "missing_count",
        (col("missing_count") == 0).alias("not_null_ok"),
        has_too_many_missing(threshold).alias("too_many_missing"),
        "is_constant",
    )


def check_not_null(rows: DataFrame) -> DataFrame:
    """Check that each column has no missing values."""
    return _build_check_results(
        run_column_checks(rows), NOT_NULL, col("not_null_ok"), is_problem=False
    )


def check_unique(rows: DataFrame) -> DataFrame:
    """Check that each column has no duplicate values."""
    return _build_check_results(
        summarize_value_counts(compute_value_counts(rows)),
        UNIQUE,
        _duplicate_count() == 0,
        is_problem=False,
    )


def check_constant(rows: DataFrame) -> DataFrame:
    """Flag columns with exactly one distinct value. A column with only missing values is not constant."""
    return _build_check_results(
        run_column_checks(rows), "constant", col("is_constant"), is_problem=True
    )


def check_missing_threshold(
    rows: DataFrame, threshold: float = MAX_MISSING_SHARE
) -> DataFrame:
    """Flag columns whose fraction of missing values exceeds ``threshold``."""
    return _build_check_results(
        run_column_checks(rows, threshold),
        "too_many_missing",
        col("too_many_missing"),
        is_problem=True,
    )


def find_sparse_deliveries(
    rows: DataFrame,
    delivery_col: str,
    columns: Sequence[str],
    threshold: float = MAX_MISSING_SHARE,
) -> DataFrame:
    """Return the ``delivery_col`` values for which the missing fraction of any of ``columns`` exceeds ``threshold``."""
    missing_ratios = [
        avg(to_comparable(rows.schema[name]).isNull().cast("int")) for name in columns
    ]
    max_ratios = rows.groupBy(delivery_col).agg(
        array_max(array(*missing_ratios)).alias("_share")
    )
    return max_ratios.filter(col("_share") > threshold).select(delivery_col)


def check_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Check for exact duplicate rows and return a single result row with a null ``column_name``."""
    stats = dedup_stats(as_comparable(rows)).withColumn(
        "column_name", lit(None).cast("string")
    )
    return _build_check_results(
        stats, "duplicate_rows", col("has_duplicate_rows"), is_problem=True
    )


def count_violations(
    rows: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``violations`` and ``violations_after_dedup`` for each rule and ``group_by`` group.

    Groups with no violations may be omitted.
    """
    _validate_rules(rules, rows.columns)
    unique_cols = {rule.column_name for rule in rules if rule.rule_name == UNIQUE}
    not_null_only_cols = sorted({rule.column_name for rule in rules} - unique_cols)
    # Only uniqueness rules require shuffling every row and retaining the actual values.
    candidates = (
        as_comparable(rows)
        if unique_cols
        else as_comparable(rows).filter(~all_not_null(not_null_only_cols))
    )
    deduped = count_copies(candidates).withColumns(
        {name: when(column(name).isNotNull(), 0) for name in not_null_only_cols}
    )
    counts = summarize_value_counts(
        compute_value_counts(
            deduped, [*sorted(unique_cols), *not_null_only_cols], group_by
        ),
        [*group_by, "column_name"],
    )
    is_not_null_rule = col("rule_name") == NOT_NULL
    return (
        counts.withColumn("rule_name", explode(lit(list(RULE_NAMES))))
        .filter(
            when(is_not_null_rule, _has_rule(rules, NOT_NULL)).otherwise(
                _has_rule(rules, UNIQUE)
            )
        )
        .select(
            *group_by,
            *Rule._fields,
            when(is_not_null_rule, col("missing_count"))
            .otherwise(_duplicate_count())
            .alias("violations"),
            when(is_not_null_rule, col("cleaned_missing"))
            .otherwise(_duplicate_count("cleaned_rows"))
            .alias("violations_after_dedup"),
        )
    )


def check_rule_table(
    rule_table: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``outcome`` of each distinct rule in ``rule_table``: 'passed', 'failed', or 'invalid' if it cannot run."""
    rule_keys = ["table_name", *Rule._fields]
    null_bigint = lit(None).cast("bigint")
    results = [
        rule_table.select(
            *rule_keys,
            null_bigint.alias("violations"),
            null_bigint.alias("violations_after_dedup"),
        )
    ]
    for table, rules in get_valid_rules(
        rule_table, {name: df.columns for name, df in tables.items()}
    ).items():
        if rules:
            results.append(
                count_violations(tables[table], rules).withColumn(
                    "table_name", lit(table)
                )
            )
    violations = F.max("violations")
    return (
        reduce(DataFrame.unionByName, results)
        .groupBy(*rule_keys)
        .agg(
            when(violations == 0, "passed")
            .when(violations > 0, "failed")
            .otherwise("invalid")
            .alias("outcome"),
            violations.alias("violations"),
            F.max("violations_after_dedup").alias("violations_after_dedup"),
        )
    )


def flag_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Deduplicate rows and add a ``broken_rules`` array. All rows that share a value violate its uniqueness rule."""
    _validate_rules(rules, rows.columns)
    deduped = materialize(as_comparable(rows).distinct())
    flagged, violations = deduped, []
    for index, rule in enumerate(rules):
        value = column(rule.column_name)
        is_violation = value.isNull()
        if rule.rule_name == UNIQUE:
            count_col = f"_holders{index}"
            duplicates = count_copies(deduped.select(value), count_col).filter(
                col(count_col) > 1
            )
            hot_keys = HotKeys.find(deduped, [rule.column_name])
            # A skew-aware join reads its input twice, so materialize to stop rescans compounding across rules.
            if hot_keys.values is not None and flagged is not deduped:
                flagged = materialize(flagged)
            flagged = hot_keys.join(flagged, duplicates, "left")
            is_violation = col(count_col).isNotNull()
        violations.append(when(is_violation, struct(*map(lit, rule))))
    broken_rules = array(*violations).cast(
        "array<struct<column_name:string,rule_name:string>>"
    )
    return flagged.select(
        *map(column, rows.columns), array_compact(broken_rules).alias("broken_rules")
    )


def suggest_rules(rows: DataFrame) -> DataFrame:
    """Suggest rules that ``rows`` already satisfies. Uniqueness is only suggested for columns with no missing values."""
    suggestions = array(
        when(col("missing_count") == 0, NOT_NULL),
        when(col("distinct_count") == col("row_count"), UNIQUE),
    )
    counts = summarize_value_counts(compute_value_counts(rows))
    return counts.select(
        "column_name", explode(array_compact(suggestions)).alias("rule_name")
    )


def build_quality_report(
    distinct_rows: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Report each column's profile, rule results, automatic checks and candidate key flag from ``count_copies`` output."""
    _validate_rules(rules, distinct_rows.columns)
    if COPY_COUNT not in distinct_rows.columns:
        raise ValueError("the report is made from the result of count_copies")
    checks = {
        "is_constant": col("distinct_count") == 1,
        "too_many_missing": has_too_many_missing(),
        "not_null_ok": when(_has_rule(rules, NOT_NULL), col("missing_count") == 0),
        "unique_ok": when(_has_rule(rules, UNIQUE), _duplicate_count() == 0),
        "duplicates_removed": col("row_count") - col("cleaned_rows"),
        "is_candidate_key": is_candidate_key(),
    }
    has_violation = col("not_null_ok").eqNullSafe(False) | col("unique_ok").eqNullSafe(
        False
    )
    return (
        profile(distinct_rows)
        .withColumns(checks)
        .withColumn(
            "failed", has_violation | col("is_constant") | col("too_many_missing")
        )
    )


def _duplicate_count(rows: str = "row_count") -> Column:
    return col(rows) - col("distinct_count") - least("missing_count", lit(1))


def _has_rule(rules: Sequence[Rule], rule_name: str) -> Column:
    return col("column_name").isin(
        [rule.column_name for rule in rules if rule.rule_name == rule_name]
    )


def _validate_rules(rules: Sequence[Rule], columns: Sequence[str]) -> None:
    if invalid := [
        rule
        for rule in rules
        if rule.column_name not in columns or rule.rule_name not in RULE_NAMES
    ]:
        raise ValueError(f"unknown column or rule name in {invalid}")


def _build_check_results(
    metrics: DataFrame, check_name: str, value: Column, is_problem: bool
) -> DataFrame:
    """Return the check's raw ``value`` and a normalized ``passed`` flag, which negates ``value`` if ``is_problem``."""
    passed = ~value if is_problem else value
    return metrics.select(
        "column_name",
        lit(check_name).alias("check_name"),
        value.alias("value"),
        passed.alias("passed"),
    )
