"""DuckDB SQL equivalents of the ``profiles`` queries."""

from quayload.queries import common_sql as sql
from quayload.queries.common_sql import (
    CSV,
    EMPLOYEE_COLUMNS,
    unpivot,
    expand_template,
    numeric_summary,
    without_nan,
)

_LINEITEM_NUMERIC_COLUMNS = "l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax"
MISSING_SHARE = "round_even((count(*) - count(value)) * 1000 / count(*), 0) / 1000"


def build_numeric_profile_query(table: str, columns: str) -> str:
    """Build a query for the count and summary statistics of each numeric column's finite values."""
    column_template = f"SELECT '@' AS column_name, CASE WHEN isfinite(@::DOUBLE) THEN @::DOUBLE END AS number FROM {table}"
    return f"""SELECT column_name, count(number) AS numeric_count, {numeric_summary("number")}
        FROM ({expand_template(column_template, columns, " UNION ALL ")}) GROUP BY column_name"""


PROFILE_TABLE = f"""
WITH counts AS (
    SELECT column_name, count(*) AS row_count, (count(*) OVER ())::INT AS column_count,
        {MISSING_SHARE} AS missing_share,
        count(DISTINCT value) AS distinct_count
    FROM {unpivot(without_nan("lineitem"))} GROUP BY column_name)
SELECT * FROM counts LEFT JOIN ({build_numeric_profile_query("lineitem", _LINEITEM_NUMERIC_COLUMNS)}) USING (column_name)"""

PROFILE_SHAPE = """
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE payslips)) AS column_count FROM payslips"""

PROFILE_MISSING = f"""
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS missing_count, {MISSING_SHARE} AS missing_share
FROM {unpivot(without_nan("payslips"))} GROUP BY column_name"""

PROFILE_DISTINCT = f"""
SELECT column_name, count(DISTINCT value) AS distinct_count FROM {unpivot(without_nan("payslips"))}
GROUP BY column_name"""

PROFILE_NUMERIC = build_numeric_profile_query("payslips", sql.PAYSLIP_NUMERIC_COLUMNS)

PROFILE_FILES = f"""
WITH {CSV},
numbers AS (
    SELECT *, {sql.cast_if_matches("value", sql.NUMBER_PATTERN, "DOUBLE")} AS number FROM cells WHERE value IS NOT NULL
    QUALIFY bool_and(coalesce(isfinite(number), false)) OVER (PARTITION BY file_id, column_no)),
counts AS (
    SELECT file_id, column_no, count(record_no) AS row_count, count(record_no) - count(value) AS missing_count,
        count(DISTINCT value) AS distinct_count
    FROM header_columns LEFT JOIN cells USING (file_id, column_no) GROUP BY file_id, column_no),
summaries AS (SELECT file_id, column_no, {numeric_summary("number")} FROM numbers GROUP BY file_id, column_no)
SELECT * FROM counts LEFT JOIN summaries USING (file_id, column_no)"""

UNPIVOTED_FEED = unpivot(
    f"(SELECT delivered_at, {EMPLOYEE_COLUMNS} FROM employee_feed)", keep="delivered_at"
)

PROFILE_DELIVERIES = f"""
SELECT *, lag(missing_share) OVER earlier AS previous_missing_share,
    lag(distinct_count) OVER earlier AS previous_distinct_count
FROM (
    SELECT delivered_at, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
        count(DISTINCT value) AS distinct_count, missing_count / row_count AS missing_share,
        missing_count * 10 > row_count * 3 AS too_many_missing
    FROM {UNPIVOTED_FEED} GROUP BY delivered_at, column_name)
WINDOW earlier AS (PARTITION BY column_name ORDER BY delivered_at)"""

EXACT_DISTINCT_ACROSS_DELIVERIES = f"""
SELECT delivered_at, column_name, count(value) AS value_count, count(DISTINCT value) AS in_delivery,
    (sum(count(DISTINCT value) FILTER (is_new)) OVER (PARTITION BY column_name ORDER BY delivered_at))::BIGINT AS so_far
FROM (SELECT *, delivered_at = min(delivered_at) OVER (PARTITION BY column_name, value) AS is_new FROM {UNPIVOTED_FEED})
GROUP BY delivered_at, column_name"""
